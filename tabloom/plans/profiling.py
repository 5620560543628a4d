"""Profiling jobs: the column statistics that generation reads, per source dataset."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.dates import wallclock_of
from tabloom.operators.profile import (
    ProfileParts,
    classify_table,
    columns_of_kind,
    max_calendar_date,
    profile_table,
)
from tabloom.operators.quantiles import approx_quartiles, long_numeric
from tabloom.plans.catalog import DATASETS
from tabloom.concurrency import map_concurrently
from tabloom.plans.exploration import ORDER_COLUMNS, SPARK_TYPE_NAMES, wallclock_sql
from tabloom.sources.parquet import read_table

NUMERIC_SOURCES = {
    "order_items": ["order_item_id", "price", "freight_value"],
    "order_payments": ["payment_sequential", "payment_installments", "payment_value"],
}
ORDER_DATETIME_COLUMNS = [c for c in ORDER_COLUMNS if c not in ("order_id", "customer_id", "order_status")]
# Dated datasets and the column that carries their date.
DATE_COLUMNS = {
    "shop_orders": "order_purchase_timestamp",
    "order_items": "shipping_limit_date",
    "order_reviews": "review_creation_date",
}

PROFILE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{ds}' AS dataset, '{c}' AS name, CASE WHEN count({c}) = 0 THEN 'unknown' ELSE 'numeric' END AS type,
       CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, avg({c}) AS mean,
       quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median,
       CASE WHEN count({c}) >= 1 THEN coalesce(stddev_samp({c}), 0.0) END AS std,
       CAST(list_sort(list({c}) FILTER (WHERE {c} IS NOT NULL))[CAST(floor((count({c}) - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS DOUBLE) AS q25,
       CAST(list_sort(list({c}) FILTER (WHERE {c} IS NOT NULL))[CAST(floor((count({c}) - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS DOUBLE) AS q75
FROM {ds}"""
    for ds, cols in NUMERIC_SOURCES.items()
    for c in cols
)

PROFILE_DATETIME_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS name, CASE WHEN count({c}) = 0 THEN 'unknown' ELSE 'datetime' END AS type,
       CAST(min({c}) AS TIMESTAMP) AS min_ts, CAST(max({c}) AS TIMESTAMP) AS max_ts,
       CAST(floor((epoch(CAST(max({c}) AS TIMESTAMP)) - epoch(CAST(min({c}) AS TIMESTAMP))) / 86400) AS BIGINT) AS range_days
FROM shop_orders"""
    for c in ORDER_DATETIME_COLUMNS
)

DELIVERED_LATE_SQL = (
    "CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN NULL "
    "ELSE order_delivered_customer_date > order_estimated_delivery_date END"
)

PROFILE_BOOLEAN_SQL = f"""
SELECT 'delivered_late' AS name, count(*) AS total_count,
       count(*) FILTER (WHERE {DELIVERED_LATE_SQL}) AS true_count,
       count(*) FILTER (WHERE ({DELIVERED_LATE_SQL}) IS NULL) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE {DELIVERED_LATE_SQL})) / count(*) END AS true_rate
FROM shop_orders
"""

MAX_DATE_SQL = """
SELECT 'shop_orders' AS dataset, 'order_purchase_timestamp' AS date_column, max(CAST(order_purchase_timestamp AS DATE)) AS max_date FROM shop_orders
UNION ALL
SELECT 'order_items', 'shipping_limit_date', max(CAST({items} AS DATE)) FROM order_items
UNION ALL
SELECT 'order_reviews', 'review_creation_date', max(CAST({reviews} AS DATE)) FROM order_reviews
""".format(items=wallclock_sql("shipping_limit_date"), reviews=wallclock_sql("review_creation_date"))


_NUMERIC_SQL_TYPES = "('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')"


def _column_profile_sql(table: str) -> str:
    """Per column of ``table``: ordinal, Spark type name, semantic type, and the string
    statistics (distinct values sorted in byte order, mean lengths), in SQL."""
    type_names = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SPARK_TYPE_NAMES.items())
    return f"""
SELECT '{table}' AS dataset, c.column_name AS name, CAST(c.ordinal_position AS INTEGER) AS ordinal,
       CASE c.data_type {type_names} ELSE lower(c.data_type) END AS dtype,
       CASE WHEN t.total = 0 OR coalesce(s.non_null, 0) = 0 THEN 'unknown'
            WHEN c.data_type IN {_NUMERIC_SQL_TYPES} THEN 'numeric'
            WHEN c.data_type IN ('DATE', 'TIMESTAMP') THEN 'datetime'
            WHEN c.data_type = 'BOOLEAN' THEN 'boolean'
            WHEN c.data_type = 'VARCHAR' THEN
              CASE WHEN contains(lower(c.column_name), '_id') OR ends_with(lower(c.column_name), 'id') THEN 'id'
                   WHEN s.n_unique / s.non_null > 0.95 THEN 'id'
                   WHEN s.n_unique < 100 THEN 'categorical'
                   ELSE 'text' END
            ELSE 'unknown' END AS type,
       s.n_unique, s.sorted_values, s.avg_length
FROM information_schema.columns c
CROSS JOIN (SELECT count(*) AS total FROM {table}) t
LEFT JOIN (
  SELECT name, count(value) AS non_null, count(DISTINCT value) AS n_unique,
         list_sort(list(DISTINCT value)) AS sorted_values, avg(length(value)) AS avg_length
  FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME name VALUE value)
  GROUP BY name) s ON c.column_name = s.name
WHERE c.table_name = '{table}'
"""


def _profiles_sql(tables, select: str, where: str) -> str:
    return " UNION ALL ".join(f"SELECT {select} FROM ({_column_profile_sql(t)}) WHERE {where}" for t in tables)


CLASSIFY_COLUMNS_SQL = _profiles_sql(DATASETS, "dataset, name, ordinal, dtype, type", "TRUE")

PROFILE_ID_SQL = _profiles_sql(
    ["customers", "shop_orders", "order_items", "order_reviews"],
    "dataset, name, n_unique, "
    "CASE length(sorted_values[1]) WHEN 32 THEN 'hash32' WHEN 36 THEN 'uuid' WHEN 64 THEN 'hash64' ELSE 'custom' END AS id_pattern, "
    "sorted_values[1:10] AS sample_ids, list_avg(list_transform(sorted_values[1:100], lambda x: length(x))) AS avg_length",
    "type = 'id'",
)

PROFILE_CATEGORICAL_SQL = _profiles_sql(
    ["customers", "products", "shop_orders", "order_payments", "order_reviews"],
    "dataset, name, n_unique, sorted_values AS unique_values",
    "type = 'categorical'",
)

PROFILE_TEXT_SQL = _profiles_sql(
    ["customers", "geolocation", "order_reviews"],
    "dataset, name, n_unique, sorted_values[1:50] AS sample_values, avg_length",
    "type = 'text'",
)


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _profiles(spark: SparkSession, tables_dir: str, datasets, parts: ProfileParts = ProfileParts()) -> DataFrame:
    return _union(map_concurrently(lambda d: profile_table(read_table(spark, tables_dir, d), d, parts), datasets))


def classify_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semantic type of every column of every source dataset."""
    return _union(map_concurrently(lambda d: classify_table(read_table(spark, tables_dir, d), d), DATASETS))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric generation statistics of the order lines and payments, exact quartiles."""
    parts = ProfileParts(strings=False, samples=False, quantiles=True)
    frames = []
    for ds, cols in NUMERIC_SOURCES.items():
        df = read_table(spark, tables_dir, ds)
        frames.append(profile_table(df.select(*cols), ds, parts))
    return _union(frames).select("dataset", "name", "type", "min", "max", "mean", "median", "std", "q25", "q75")


def profile_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct count, pattern, samples and mean length of every id column."""
    parts = ProfileParts(strings=True, samples=True, quantiles=False)
    prof = _profiles(spark, tables_dir, ["customers", "shop_orders", "order_items", "order_reviews"], parts)
    return prof.where(F.col("type") == "id").select("dataset", "name", "n_unique", "id_pattern", "sample_ids", "avg_length")


def profile_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value set of every categorical column."""
    parts = ProfileParts(strings=True, samples=True, quantiles=False)
    prof = _profiles(spark, tables_dir, ["customers", "products", "shop_orders", "order_payments", "order_reviews"], parts)
    return prof.where(F.col("type") == "categorical").select("dataset", "name", "n_unique", "unique_values")


def profile_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct count, 50 samples and mean length of every free-text column."""
    parts = ProfileParts(strings=True, samples=True, quantiles=False)
    prof = _profiles(spark, tables_dir, ["customers", "geolocation", "order_reviews"], parts)
    return prof.where(F.col("type") == "text").select("dataset", "name", "n_unique", "sample_values", "avg_length")


def profile_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest, latest and whole-day span of each datetime column of the orders."""
    orders = read_table(spark, tables_dir, "shop_orders")
    cols = columns_of_kind(orders, "datetime")
    parts = ProfileParts(strings=False, samples=False, quantiles=False)
    return profile_table(orders.select(*cols), "shop_orders", parts).select("name", "type", "min_ts", "max_ts", "range_days")


def delivered_late(orders: DataFrame) -> DataFrame:
    """The built yes/no column: delivered after the estimate (null if either is missing)."""
    return orders.select(
        (wallclock_of(orders, "order_delivered_customer_date") > wallclock_of(orders, "order_estimated_delivery_date")).alias(
            "delivered_late"
        )
    )


def profile_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True count and true rate (over all rows) of ``delivered_late``."""
    flags = delivered_late(read_table(spark, tables_dir, "shop_orders"))
    prof = profile_table(flags, "shop_orders", ProfileParts(strings=False, samples=False, quantiles=False))
    return prof.select(
        "name", "total_count", F.coalesce("true_count", F.lit(0)).cast("bigint").alias("true_count"), "null_count",
        F.coalesce("true_rate", F.lit(0.0)).alias("true_rate"),
    )


def profile_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full profile of every source dataset over its whole history, one row per column."""
    return _profiles(spark, tables_dir, DATASETS)


def max_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest calendar date of each dated dataset, from a timestamp or from text."""
    frames = []
    for ds, col in DATE_COLUMNS.items():
        df = read_table(spark, tables_dir, ds)
        frames.append(df.agg(max_calendar_date(df, col).alias("max_date")).select(
            F.lit(ds).alias("dataset"), F.lit(col).alias("date_column"), "max_date"))
    return _union(frames)


def approx_quantile_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quartiles of the numeric order-line and payment columns (1/10000 rank error)."""
    frames = []
    for ds, cols in NUMERIC_SOURCES.items():
        df = read_table(spark, tables_dir, ds)
        names = spark.createDataFrame([(c,) for c in cols], "name string")  # a column without values has a row too
        frames.append(names.join(approx_quartiles(long_numeric(df, cols)), "name", "left").fillna(0, "count").select(F.lit(ds).alias("dataset"), "*"))
    return _union(frames).select("dataset", "name", F.col("count").cast("bigint"), "q25", "median", "q75")
