"""Data-quality reports over the landed marketplace tables.

``key_concentration`` shows the hot keys (one seller, one product) that skew joins and
key sampling, ``seller_concentration`` how far the lines pile up on few of them; ``dirty_value_report`` counts each kind of dirty postal, state and city
value before generation learns from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.functions.postal import postal_as_integer
from tabloom.sources.parquet import read_table

TOP_KEYS = 10
CONCENTRATION_KEYS = {"order_items": ["seller_id", "product_id"], "shop_orders": ["customer_id"]}
PLACES = {
    "customers": ("customer_zip_code_prefix", "customer_state", "customer_city"),
    "sellers": ("seller_zip_code_prefix", "seller_state", "seller_city"),
    "geolocation": ("geolocation_zip_code_prefix", "geolocation_state", "geolocation_city"),
}

KEY_CONCENTRATION_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  SELECT '{t}' AS dataset, '{k}' AS key_column, {k} AS key_value, count(*) AS rows,
         count(*) / sum(count(*)) OVER () AS share,
         row_number() OVER (ORDER BY count(*) DESC, {k}) AS rank
  FROM {t} GROUP BY {k}) WHERE rank <= {TOP_KEYS}"""
    for t, cols in CONCENTRATION_KEYS.items()
    for k in cols
)

SELLER_CONCENTRATION_SQL = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, {kind}_id AS key, count(*) AS lines,
       count(*) / sum(count(*)) OVER () AS share, rank() OVER (ORDER BY count(*) DESC) AS rank,
       sum(count(*)) OVER (ORDER BY count(*) DESC) / sum(count(*)) OVER () AS cumulative_share
FROM order_items GROUP BY {kind}_id"""
    for kind in ("seller", "product")
)


def _postal_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'null' WHEN {c} BETWEEN 1000 AND 9999 THEN 'lost_leading_zero' "
        f"WHEN {c} BETWEEN 10000 AND 99999 THEN 'five_digit' WHEN {c} BETWEEN 10000000 AND 99999999 THEN 'eight_digit' "
        "ELSE 'impossible' END"
    )


def _state_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'null' WHEN regexp_matches({c}, '^[A-Z]{{2}}$') THEN 'valid' "
        f"WHEN trim({c}) <> {c} THEN 'padded' WHEN upper({c}) <> {c} THEN 'lower_case' ELSE 'other' END"
    )


def _city_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'null' WHEN trim({c}) <> {c} THEN 'padded' "
        f"WHEN upper({c}) = {c} THEN 'upper_case' ELSE 'plain' END"
    )


DIRTY_VALUE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, '{col}' AS column, {kind} AS kind, count(*) AS rows FROM {t} GROUP BY 1, 2, 3"
    for t, (z, st, ci) in PLACES.items()
    for col, kind in ((z, _postal_sql(z)), (st, _state_sql(st)), (ci, _city_sql(ci)))
)


def key_concentration(spark: SparkSession, tables_dir: str, top: int = TOP_KEYS) -> DataFrame:
    """The ``top`` heaviest values of each foreign key with their rows and share of rows.

    Counting is a map-side-combined aggregate and the top-k keeps ``top`` rows per task,
    so a key holding a third of all rows costs nothing extra."""
    frames = []
    for table, cols in CONCENTRATION_KEYS.items():
        df = read_table(spark, tables_dir, table)
        for k in cols:
            total = df.count()
            heaviest = [F.col("rows").desc(), F.col(k)]
            top_rows = df.groupBy(k).agg(F.count(F.lit(1)).alias("rows")).orderBy(*heaviest).limit(top)
            frames.append(
                top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*heaviest))).select(
                    F.lit(table).alias("dataset"), F.lit(k).alias("key_column"), F.col(k).alias("key_value"),
                    F.col("rows").cast("bigint"), (F.col("rows") / F.lit(float(total))).alias("share"),
                    F.col("rank").cast("bigint"),
                )
            )
    return reduce(lambda a, b: a.unionByName(b), frames)


def _postal_class(col, dtype):
    v = postal_as_integer(col, dtype)
    return (
        F.when(col.isNull(), "null")
        .when(v.isNull(), "unparseable")
        .when(v.between(1000, 9999), "lost_leading_zero")
        .when(v.between(10000, 99999), "five_digit")
        .when(v.between(10000000, 99999999), "eight_digit")
        .otherwise("impossible")
    )


def _state_class(col):
    return (
        F.when(col.isNull(), "null")
        .when(col.rlike("^[A-Z]{2}$"), "valid")
        .when(F.trim(col) != col, "padded")
        .when(F.upper(col) != col, "lower_case")
        .otherwise("other")
    )


def _city_class(col):
    return (
        F.when(col.isNull(), "null")
        .when(F.trim(col) != col, "padded")
        .when(F.upper(col) == col, "upper_case")
        .otherwise("plain")
    )


def dirty_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (dataset, column, kind of value) for the postal, state and city columns."""
    frames = []
    for table, (zip_col, state_col, city_col) in PLACES.items():
        df = read_table(spark, tables_dir, table)
        classes = df.select(
            F.inline(
                F.array(
                    F.struct(F.lit(zip_col).alias("column"), _postal_class(F.col(zip_col), df.schema[zip_col].dataType).alias("kind")),
                    F.struct(F.lit(state_col).alias("column"), _state_class(F.col(state_col)).alias("kind")),
                    F.struct(F.lit(city_col).alias("column"), _city_class(F.col(city_col)).alias("kind")),
                )
            )
        )
        frames.append(
            classes.groupBy("column", "kind").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(table).alias("dataset"), "column", "kind", "rows")
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def seller_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every seller and product, their share and rank, and the share held down to that rank.

    Keys with equally many lines share a rank. Only the different line counts are put in
    order, and there are far fewer of those than keys.
    """
    lines = read_table(spark, tables_dir, "order_items")
    count = lambda kind: lines.groupBy(F.col(f"{kind}_id").alias("key")).agg(F.count("*").alias("lines")).select(F.lit(kind).alias("kind"), "key", "lines")
    keys = count("seller").union(count("product"))
    levels = keys.groupBy("kind", "lines").agg(F.count("*").alias("keys"))
    down = Window.partitionBy("kind").orderBy(F.desc("lines"))
    total = F.sum(F.col("keys") * F.col("lines")).over(Window.partitionBy("kind"))
    placed = levels.select(
        "kind",
        "lines",
        (F.col("lines") / total).alias("share"),
        (F.sum("keys").over(down) - F.col("keys") + 1).alias("rank"),
        (F.sum(F.col("keys") * F.col("lines")).over(down) / total).alias("cumulative_share"),
    )
    return keys.join(placed, ["kind", "lines"]).select("kind", "key", "lines", "share", "rank", "cumulative_share")
