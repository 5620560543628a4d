"""Exploration jobs over the marketplace tables.

Each job takes a Spark session and the folder holding the tables (``NAME.parquet``) and
returns a lazy DataFrame.  ``*_SQL`` constants state the same results in plain SQL over
the tables as views, for checking the jobs against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.postal import normalize_postal as postal_prefix
from tabloom.operators import explore
from tabloom.operators.profile import profile_table
from tabloom.sources.parquet import read_table

PREVIEW_ROWS = 20
ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date", "batch_date",
]
CUSTOMER_COLUMNS = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
ORDER_ITEM_NUMERIC = ["order_item_id", "price", "freight_value"]

# Text accepted as a wall-clock timestamp, in DuckDB's regular-expression dialect.
_WALLCLOCK_SQL = r"'^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$'"


def wallclock_sql(col: str) -> str:
    """SQL twin of ``parse_wallclock_text`` for text columns."""
    return (
        f"CASE WHEN regexp_matches({col}, {_WALLCLOCK_SQL}) "
        f"THEN TRY_CAST(replace(regexp_replace({col}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END"
    )


PREVIEW_ORDERS_SQL = f"""
SELECT * FROM shop_orders
ORDER BY order_purchase_timestamp, order_id, batch_date
LIMIT {PREVIEW_ROWS}
"""

DISTINCT_CUSTOMER_KEYS_SQL = "SELECT DISTINCT customer_id FROM shop_orders WHERE customer_id IS NOT NULL"

DISTINCT_PURCHASE_DATES_SQL = """
SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS purchase_date
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL ORDER BY 1
"""

DISTINCT_SHIPPING_DATES_SQL = f"""
SELECT DISTINCT CAST({wallclock_sql('shipping_limit_date')} AS DATE) AS shipping_date
FROM order_items
WHERE {wallclock_sql('shipping_limit_date')} IS NOT NULL
ORDER BY 1
"""

NORMALIZE_POSTAL_SQL = """
SELECT customer_id, customer_zip_code_prefix AS zip_raw,
       CASE WHEN customer_zip_code_prefix BETWEEN 1000 AND 99999 THEN customer_zip_code_prefix
            WHEN customer_zip_code_prefix BETWEEN 10000000 AND 99999999 THEN customer_zip_code_prefix // 1000
       END AS zip_prefix
FROM customers
"""

DESCRIBE_ORDER_ITEMS_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS name, CAST({c} AS DOUBLE) AS x FROM order_items" for c in ORDER_ITEM_NUMERIC
) + """)
SELECT name, count(x) AS count, count(*) - count(x) AS null_count, avg(x) AS mean,
       coalesce(stddev_samp(x), 0.0) AS std, min(x) AS min,
       list_sort(list(x) FILTER (WHERE x IS NOT NULL))[CAST(floor((count(x) - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS q25,
       quantile_cont(x, 0.5) AS median,
       list_sort(list(x) FILTER (WHERE x IS NOT NULL))[CAST(floor((count(x) - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS q75,
       max(x) AS max
FROM v GROUP BY name
"""

# Spark's simple type names for the SQL engine's type names of the tables' columns.
SPARK_TYPE_NAMES = {
    "VARCHAR": "string", "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double",
    "DATE": "date", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean",
}

TABLE_SHAPE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS ordinal, column_name AS name,
       CASE data_type {cases} ELSE lower(data_type) END AS type,
       (SELECT count(*) FROM order_items) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'order_items') AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'order_items'
""".format(cases=" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SPARK_TYPE_NAMES.items()))

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS name, count(*) AS total_count, count(*) - count({c}) AS null_count, "
    f"CASE WHEN count(*) = 0 THEN 1.0 ELSE (count(*) - count({c})) / count(*) END AS null_rate FROM shop_orders"
    for c in ORDER_COLUMNS
)

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS name, count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS n_unique FROM customers"
    for c in CUSTOMER_COLUMNS
)


def preview_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 orders by purchase time (then order id, then landing day)."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return explore.preview(orders, ["order_purchase_timestamp", "order_id", "batch_date"], PREVIEW_ROWS)


def distinct_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys referenced by orders: the parent key pool of generated orders."""
    return explore.distinct_values(read_table(spark, tables_dir, "shop_orders"), "customer_id")


def distinct_purchase_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct calendar days with orders."""
    return explore.distinct_dates(read_table(spark, tables_dir, "shop_orders"), "order_purchase_timestamp", "purchase_date")


def distinct_shipping_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct days of the shipping limits, which land as mixed-format text."""
    return explore.distinct_dates(read_table(spark, tables_dir, "order_items"), "shipping_limit_date", "shipping_date")


def normalize_postal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customer postal values with their five-digit prefix, or null."""
    customers = read_table(spark, tables_dir, "customers")
    raw = customers.schema["customer_zip_code_prefix"].dataType
    return customers.select(
        "customer_id",
        F.col("customer_zip_code_prefix").cast("bigint").alias("zip_raw"),
        postal_prefix(F.col("customer_zip_code_prefix"), raw).alias("zip_prefix"),
    )


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, and the name and type of each column of the order lines."""
    return explore.table_shape(read_table(spark, tables_dir, "order_items")).select(
        "ordinal", "name", "type", "row_count", "column_count"
    )


def describe_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the numeric columns of the order lines, exact quartiles."""
    return explore.describe_numeric(read_table(spark, tables_dir, "order_items"), ORDER_ITEM_NUMERIC)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts and rates of every column of the orders."""
    return explore.null_profile(read_table(spark, tables_dir, "shop_orders"))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values of every customers column, a null counting as one value."""
    return explore.distinct_counts(read_table(spark, tables_dir, "customers"))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct counts of every column of the largest table."""
    return explore.approx_distinct_counts(read_table(spark, tables_dir, "order_items"))


def eda_report(spark: SparkSession, tables_dir: str, table: str = "order_items") -> DataFrame:
    """One exploratory report of a table: per column its position, type, nulls, distinct
    count, numeric summary and semantic type, with the row count and its values in the first
    rows as text.  ``print_report`` prints it together with the preview."""
    df = read_table(spark, tables_dir, table)
    prof = profile_table(df, table)
    counts = explore.distinct_counts(df).withColumnRenamed("n_unique", "distinct_values")
    cells = F.array(*(F.struct(F.lit(c).alias("name"), F.coalesce(F.col(c).cast("string"), F.lit("null")).alias("value")) for c in df.columns))
    preview = df.limit(PREVIEW_ROWS).select(F.inline(cells)).groupBy("name").agg(F.collect_list("value").alias("preview"))
    return (
        prof.join(counts, "name", "left")
        .join(preview, "name", "left")
        .select(
            F.lit(table).alias("table"), "ordinal", "name", "dtype", "type", F.col("total_count").alias("rows"),
            "null_count", "null_rate", "distinct_values", "min", "q25", "median", "q75", "max", "mean", "std", "preview",
        )
        .orderBy("ordinal")
    )


def print_report(spark: SparkSession, tables_dir: str, table: str = "order_items", rows: int = PREVIEW_ROWS) -> None:
    """Print the shape, schema, preview and per-column report of one table."""
    df = read_table(spark, tables_dir, table)
    print(f"{table}: {len(df.columns)} columns")
    df.printSchema()
    df.limit(rows).show(rows, truncate=40)
    eda_report(spark, tables_dir, table).show(len(df.columns), truncate=False)
