"""Exploration operators: previews, shapes, summaries, null and distinct counts.

Each returns a small DataFrame built by one lazy plan; per-column results are produced by
a single wide aggregate turned into long form with ``inline``, so the table is scanned
once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.functions.dates import calendar_date_of
from tabloom.operators.profile import columns_of_kind
from tabloom.operators.quantiles import exact_quartiles, long_numeric

# Below this estimate an approximate distinct count is replaced by the exact one, which
# is cheap there: the value set of such a column is tiny after map-side combining.
EXACT_BELOW = 200


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 20) -> DataFrame:
    """First ``n`` rows in a total order (a bounded top-k: each task keeps n rows)."""
    return df.orderBy(*order_by).limit(n)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of one column, compared exactly."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def distinct_dates(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Sorted distinct calendar dates of a timestamp, date or text column."""
    d = calendar_date_of(df, column).alias(alias)
    return df.select(d).where(F.col(alias).isNotNull()).distinct().orderBy(alias)


def table_shape(df: DataFrame) -> DataFrame:
    """(ordinal, name, type, row_count, column_count), one row per column, one scan."""
    n = len(df.columns)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("name"),
                F.lit(f.dataType.simpleString()).alias("type"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.inline(rows), F.col("row_count").cast("bigint"), F.lit(n).cast("int").alias("column_count")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """(name, total_count, null_count, null_rate) per column; an empty table has rate 1.0."""
    aggs = [F.count(F.lit(1)).alias("__total")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)
    ]
    rows = F.array(
        *[F.struct(F.lit(c).alias("name"), F.col(f"__n{i}").cast("bigint").alias("null_count")) for i, c in enumerate(df.columns)]
    )
    return df.agg(*aggs).select(F.col("__total").cast("bigint").alias("total_count"), F.inline(rows)).select(
        "name",
        "total_count",
        "null_count",
        F.when(F.col("total_count") == 0, F.lit(1.0)).otherwise(F.col("null_count") / F.col("total_count")).alias("null_rate"),
    )


def _comparable_text(c: Column, dtype: T.DataType) -> Column:
    """A string that is equal exactly when two values of ``dtype`` are equal."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return (c + F.lit(0.0)).cast("string")  # folds -0.0 into 0.0, as Spark grouping does
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def _long_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    pairs = F.array(
        *[F.struct(F.lit(f.name).alias("name"), _comparable_text(F.col(f"`{f.name}`"), f.dataType).alias("value")) for f in fields]
    )
    return df.select(F.inline(pairs))


def distinct_counts(df: DataFrame, count_null: bool = True) -> DataFrame:
    """(name, n_unique): exact distinct values per column, a null counting as one value.

    One shuffle of (column, value) pairs, combined map-side, instead of one
    ``count(distinct)`` per column, which would multiply the input per column.
    """
    pairs = _long_text(df)
    if not count_null:
        pairs = pairs.filter(F.col("value").isNotNull())
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "name string")
    counts = pairs.distinct().groupBy("name").agg(F.count(F.lit(1)).alias("n_unique"))
    return names.join(counts, "name", "left").select("name", F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """(name, n_unique_approx): HyperLogLog++ estimates of distinct non-null values.

    One pass with a few kilobytes of state per column.  Columns whose estimate is below
    ``EXACT_BELOW`` are then counted exactly, reading only those columns: a small
    estimate proves the value set is tiny, so that second pass is cheap at any scale.
    """
    est = df.agg(*[F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(c) for c in df.columns]).first().asDict()
    small = [c for c, v in est.items() if v < EXACT_BELOW]
    exact = {}
    if small:
        exact = {r["name"]: r["n_unique"] for r in distinct_counts(df.select(*[F.col(f"`{c}`") for c in small]), count_null=False).collect()}
    rows = [(c, int(exact.get(c, est[c]))) for c in df.columns]
    return df.sparkSession.createDataFrame(rows, "name string, n_unique_approx bigint")


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(name, count, null_count, mean, std, min, q25, median, q75, max) per numeric column.

    ``std`` is the sample standard deviation, 0.0 with fewer than two values; quartiles
    and median are exact (see ``quantiles.exact_quartiles``).
    """
    columns = list(columns) if columns is not None else columns_of_kind(df, "numeric")
    aggs = []
    rows = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        p = f"__{i}_"
        aggs += [F.count(v).alias(p + "count"), F.count_if(v.isNull()).alias(p + "nulls"), F.avg(v).alias(p + "mean"),
                 F.stddev_samp(v).alias(p + "std"), F.min(v).alias(p + "min"), F.max(v).alias(p + "max")]
        rows.append(
            F.struct(
                F.lit(c).alias("name"),
                F.col(p + "count").cast("bigint").alias("count"),
                F.col(p + "nulls").cast("bigint").alias("null_count"),
                F.col(p + "mean").alias("mean"),
                F.coalesce(F.col(p + "std"), F.lit(0.0)).alias("std"),
                F.col(p + "min").alias("min"),
                F.col(p + "max").alias("max"),
            )
        )
    wide = df.agg(*aggs).select(F.inline(F.array(*rows)))
    q = exact_quartiles(long_numeric(df, columns)).drop("count")
    return wide.join(q, "name", "left").select(
        "name", "count", "null_count", "mean", "std", "min", "q25", "median", "q75", "max"
    )
