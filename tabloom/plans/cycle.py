"""The daily flagship run: profile the orders history, generate the next day, validate it.

The day's size follows the history (its mean orders per landing day), so the work grows
with the tables.  The generated batch is checked before anything would be written: every
order on its own day, every customer key existing, no order id repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators import validate as v
from tabloom.operators.profile import max_calendar_date
from tabloom.plans.catalog import MARKETPLACE, ORDER_TS
from tabloom.plans.generate import generate_day
from tabloom.sources.parquet import read_table

SEED = 20240901
REPORT_SCHEMA = "check string, subject string, value double, passed boolean, detail string"


def daily_size(orders: DataFrame) -> int:
    """Mean orders per landing day of the history (at least one)."""
    row = orders.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("batch_date").alias("days")).first()
    return max(1, round(row["n"] / max(1, row["days"])))


def next_day_batch(spark: SparkSession, tables: dict[str, DataFrame], seed: int = SEED) -> tuple[dt.date, DataFrame]:
    orders = tables["shop_orders"]
    day = orders.agg(max_calendar_date(orders, ORDER_TS)).first()[0] + dt.timedelta(days=1)
    batch = generate_day(spark, MARKETPLACE["shop_orders"], tables, daily_size(orders), day, seed)
    return day, batch


def validate_orders_batch(batch: DataFrame, customers: DataFrame) -> DataFrame:
    temporal = v.check_temporal(batch, ORDER_TS).select(
        F.lit("temporal").alias("check"), F.col("batch_date").cast("string").alias("subject"),
        F.col("span_days").cast("double").alias("value"), "passed",
        F.concat_ws(" ", F.lit("rows"), F.col("rows").cast("string")).alias("detail"),
    )
    referential = v.check_referential(batch.select("customer_id"), "customer_id", customers.select("customer_id"),
                                      "customer_id", "shop_orders", "customers").select(
        F.lit("referential").alias("check"), F.lit("shop_orders.customer_id->customers").alias("subject"),
        F.col("orphan_keys").cast("double").alias("value"), "passed",
        F.concat_ws(" ", F.lit("child keys"), F.col("child_keys").cast("string")).alias("detail"),
    )
    unique = v.check_unique(batch, ["order_id"], "shop_orders").select(
        F.lit("unique").alias("check"), F.lit("shop_orders").alias("subject"),
        F.col("duplicates").cast("double").alias("value"), "passed",
        F.concat_ws(" ", F.lit("rows"), F.col("rows").cast("string")).alias("detail"),
    )
    return temporal.unionByName(referential).unionByName(unique)


def daily_orders_cycle(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Generate the next day of orders from the profiled history and validate the batch."""
    tables = {t: read_table(spark, tables_dir, t) for t in ("shop_orders", "customers")}
    _, batch = next_day_batch(spark, tables, seed)
    return validate_orders_batch(batch, tables["customers"])
