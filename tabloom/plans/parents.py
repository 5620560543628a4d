"""Parent-key jobs: key pools, key sampling, related rows, foreign keys and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.postal import normalize_postal
from tabloom.operators.geo import enrich_region as attach_region
from tabloom.operators.keys import (
    assign_foreign_keys as fill_foreign_keys,
    draw_with_replacement,
    key_pool as choose_pool,
    related_rows as fetch_related,
    sample_random,
    sample_recent,
)
from tabloom.plans.catalog import MARKETPLACE, ORDER_TS
from tabloom.sources.parquet import read_table

SEED = 20240901
RECENT_KEYS = 500
GEOLOCATION_ROWS = 20_000
# A prefix that cannot be normalised is placed in this postal region.
FALLBACK_PREFIX = 1000
POSTAL_HINTS = ("zip", "cep")

SAMPLE_KEYS_RECENT_SQL = f"""
SELECT order_id, max(order_purchase_timestamp) AS purchase_ts
FROM shop_orders WHERE order_id IS NOT NULL
GROUP BY order_id
ORDER BY purchase_ts DESC, order_id
LIMIT {RECENT_KEYS}
"""

KEY_POOL_SQL = """
SELECT DISTINCT order_id FROM shop_orders
WHERE order_id IS NOT NULL
  AND (order_status = 'approved'
       OR NOT EXISTS (SELECT 1 FROM shop_orders WHERE order_status = 'approved' AND order_id IS NOT NULL))
"""

RELATED_ROWS_SQL = """
SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp
FROM shop_orders
WHERE order_id IN (SELECT order_id FROM order_reviews WHERE review_score = 1)
"""


def key_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order keys a child may use: approved orders if there are any, else all orders."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return choose_pool(orders.where(F.col("order_status") == "approved"), orders, "order_id")


def sample_keys_random(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """A uniformly random half (or ``n``) of the distinct customer keys, exactly sized."""
    pool = read_table(spark, tables_dir, "customers").select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    n = pool.count() // 2 if n is None else n
    return sample_random(pool, "customer_id", n, seed).select("customer_id")


def sample_keys_replacement(spark: SparkSession, tables_dir: str, factor: int = 10, seed: int = SEED) -> DataFrame:
    """Ten draws per seller key, uniform with replacement: (draw, seller_id)."""
    pool = read_table(spark, tables_dir, "sellers").select("seller_id").where(F.col("seller_id").isNotNull()).distinct()
    size = pool.count()
    return draw_with_replacement(spark, pool, "seller_id", factor * size, seed, size)


def order_recency_pool(orders: DataFrame) -> DataFrame:
    """Distinct order keys with their latest purchase time."""
    return orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max(ORDER_TS).alias(ORDER_TS))


def sample_keys_recent(spark: SparkSession, tables_dir: str, n: int = RECENT_KEYS) -> DataFrame:
    """The 500 most recently purchased orders, ties by key."""
    pool = order_recency_pool(read_table(spark, tables_dir, "shop_orders"))
    return sample_recent(pool, "order_id", ORDER_TS, n).select("order_id", F.col(ORDER_TS).alias("purchase_ts"))


def related_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders behind the worst (score 1) reviews, one projected row each."""
    reviews = read_table(spark, tables_dir, "order_reviews")
    keys = reviews.where(F.col("review_score") == 1).select("order_id")
    orders = read_table(spark, tables_dir, "shop_orders")
    return fetch_related(orders, keys, "order_id", ["order_id", "customer_id", "order_status", ORDER_TS]).select(
        "order_id", "customer_id", "order_status", ORDER_TS
    )


def assign_foreign_keys(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Keys for two order lines per order: order_id by recency, product and seller at random."""
    orders = read_table(spark, tables_dir, "shop_orders")
    pools = {
        "order_id": order_recency_pool(orders),
        "product_id": read_table(spark, tables_dir, "products").select("product_id").where(F.col("product_id").isNotNull()).distinct(),
        "seller_id": read_table(spark, tables_dir, "sellers").select("seller_id").where(F.col("seller_id").isNotNull()).distinct(),
    }
    n = 2 * pools["order_id"].count()
    deps = [link.dependency for link in MARKETPLACE["order_items"].parents]
    lines = spark.range(n).withColumnRenamed("id", "line_no")
    return fill_foreign_keys(spark, lines, "line_no", pools, deps, seed).select("line_no", "order_id", "product_id", "seller_id")


def _customer_regions(spark: SparkSession, tables_dir: str, most_specific_first: bool, seed: int) -> DataFrame:
    customers = read_table(spark, tables_dir, "customers")
    raw = customers.schema["customer_zip_code_prefix"].dataType
    with_prefix = customers.select(
        "customer_id", normalize_postal(F.col("customer_zip_code_prefix"), raw).alias("zip_prefix")
    ).where(F.col("zip_prefix").isNotNull())
    regions = read_table(spark, tables_dir, "postal_regions")
    out = attach_region(with_prefix, F.col("zip_prefix"), regions, seed, most_specific_first, salt=F.xxhash64("customer_id"))
    return out.select("customer_id", "zip_prefix", "state", "city", "lat", "lng")


def enrich_region(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """State, city and jittered coordinates of every customer with a valid postal prefix."""
    return _customer_regions(spark, tables_dir, False, seed)


def enrich_region_specific_first(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """As ``enrich_region``, trying the two-digit region before the one-digit one."""
    return _customer_regions(spark, tables_dir, True, seed)


def postal_pool(customers: DataFrame, key: str, other: DataFrame | None = None) -> DataFrame:
    """Distinct raw customer postal values; if there are none, the values of columns that are
    named like postal codes, in the other table if given."""
    other = customers if other is None else other
    columns = [c for c in other.columns if any(h in c.lower() for h in POSTAL_HINTS)]
    for table, column in [(customers, key), *((other, c) for c in columns)]:
        pool = table.select(F.col(column).try_cast("bigint").alias("zip")).where(F.col("zip").isNotNull()).distinct()
        if not pool.isEmpty():
            return pool
    raise ValueError("no postal values to build geolocation from")


def geolocation_rows(spark: SparkSession, customers: DataFrame, regions: DataFrame, n: int, seed: int,
                     key: str = "customer_zip_code_prefix", known: DataFrame | None = None) -> DataFrame:
    """``n`` geolocation rows whose prefixes are drawn from the customers' postal values
    (without replacement when the pool allows), placed in their postal region. If customers
    have none, those of ``known`` places are drawn."""
    pool = postal_pool(customers, key, known)
    size = pool.count()
    if n <= size:
        drawn = sample_random(pool, "zip", n, seed).select(F.col("idx").alias("row_no"), "zip")
    else:
        drawn = draw_with_replacement(spark, pool, "zip", n, seed, size, "row_no")
    prefix = F.coalesce(normalize_postal(F.col("zip")), F.lit(FALLBACK_PREFIX).cast("bigint"))
    enriched = attach_region(drawn, prefix, regions, seed, salt=F.col("row_no"))
    return enriched.select(
        F.col("zip").cast("bigint").alias("geolocation_zip_code_prefix"),
        F.col("lat").alias("geolocation_lat"),
        F.col("lng").alias("geolocation_lng"),
        F.col("city").alias("geolocation_city"),
        F.col("state").alias("geolocation_state"),
    )


def synth_geolocation(spark: SparkSession, tables_dir: str, n: int = GEOLOCATION_ROWS, seed: int = SEED) -> DataFrame:
    """20,000 generated geolocation rows tied to customer postal prefixes."""
    return geolocation_rows(
        spark, read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "postal_regions"), n, seed
    )
