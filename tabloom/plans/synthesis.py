"""Synthesis jobs: profile a source table over its whole history, then generate.

Each job profiles on the cluster, brings the bounded profile to the driver and generates
rows with column expressions over ``range(n)``.  Outputs carry ``row_no`` so that the
same seed can be checked to give the same rows on any partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators import synth
from tabloom.operators.profile import FOR_GENERATION, max_calendar_date, profile_rows, profile_table
from tabloom.operators.synth import RowCoords, row_frame
from tabloom.plans.catalog import ORDER_TS
from tabloom.plans.profiling import delivered_late
from tabloom.sources.parquet import read_table

SEED = 20240901


def _profile(spark: SparkSession, tables_dir: str, dataset: str, columns: Sequence[str] | None = None,
             type_overrides: Mapping[str, str] | None = None, table: DataFrame | None = None) -> dict[str, dict]:
    df = table if table is not None else read_table(spark, tables_dir, dataset)
    if columns:
        df = df.select(*columns)
    prof = profile_table(df, dataset, FOR_GENERATION, type_overrides=dict(type_overrides or {}))
    return {p["name"]: p for p in profile_rows(prof)}


def next_purchase_day(spark: SparkSession, tables_dir: str) -> dt.date:
    """The day after the latest purchase date of the orders."""
    orders = read_table(spark, tables_dir, "shop_orders")
    latest = orders.agg(max_calendar_date(orders, ORDER_TS)).first()[0]
    return latest + dt.timedelta(days=1)


def _generate(spark: SparkSession, n: int, columns: Sequence[tuple[str, dict]], seed: int, tag: str,
              masked: bool, day: dt.date | None = None, on_day: Sequence[str] = ()) -> DataFrame:
    rows = row_frame(spark, n)
    at = RowCoords(F.col("row_no"), F.lit(tag), F.lit(day) if day else None)
    exprs = []
    for dataset, prof in columns:
        if masked:
            exprs.append(synth.column_expr(prof, seed, dataset, at, on_day=prof["name"] in on_day))
        else:
            values = synth.column_values(prof, seed, dataset, at, on_day=prof["name"] in on_day)
            exprs.append(values.cast(prof["dtype"]).alias(prof["name"]))
    return rows.select("row_no", *exprs)


def synth_nulls(spark: SparkSession, tables_dir: str, n: int = 200_000, seed: int = SEED) -> DataFrame:
    """Review titles and messages blanked at their profiled null rates."""
    cols = ["review_comment_title", "review_comment_message"]
    prof = _profile(spark, tables_dir, "order_reviews", cols)
    return _generate(spark, n, [("order_reviews", prof[c]) for c in cols], seed, "nulls", masked=True)


def synth_id(spark: SparkSession, tables_dir: str, n: int = 100_000, seed: int = SEED) -> DataFrame:
    """Fresh order and review ids in their profiled patterns."""
    orders = _profile(spark, tables_dir, "shop_orders", ["order_id"])
    reviews = _profile(spark, tables_dir, "order_reviews", ["review_id"])
    return _generate(spark, n, [("shop_orders", orders["order_id"]), ("order_reviews", reviews["review_id"])],
                     seed, "ids", masked=False)


def synth_numeric(spark: SparkSession, tables_dir: str, n: int = 200_000, seed: int = SEED) -> DataFrame:
    """Order-line prices, freight and line numbers from their profiled distributions."""
    cols = ["price", "freight_value", "order_item_id"]
    prof = _profile(spark, tables_dir, "order_items", cols)
    return _generate(spark, n, [("order_items", prof[c]) for c in cols], seed, "numeric", masked=False)


def synth_categorical(spark: SparkSession, tables_dir: str, n: int = 200_000, seed: int = SEED) -> DataFrame:
    """Order statuses and payment types chosen uniformly from their value sets."""
    orders = _profile(spark, tables_dir, "shop_orders", ["order_status"])
    payments = _profile(spark, tables_dir, "order_payments", ["payment_type"])
    return _generate(spark, n, [("shop_orders", orders["order_status"]), ("order_payments", payments["payment_type"])],
                     seed, "categorical", masked=False)


def synth_text(spark: SparkSession, tables_dir: str, n: int = 100_000, seed: int = SEED) -> DataFrame:
    """Review messages chosen uniformly among 50 profiled samples, byte for byte."""
    col = "review_comment_message"
    prof = _profile(spark, tables_dir, "order_reviews", [col], type_overrides={col: "text"})
    return _generate(spark, n, [("order_reviews", prof[col])], seed, "text", masked=False)


def synth_timestamp_day(spark: SparkSession, tables_dir: str, n: int = 100_000, seed: int = SEED) -> DataFrame:
    """Purchase times spread uniformly over the day after the latest purchase."""
    day = next_purchase_day(spark, tables_dir)
    prof = _profile(spark, tables_dir, "shop_orders", [ORDER_TS])
    return _generate(spark, n, [("shop_orders", prof[ORDER_TS])], seed, day.isoformat(), masked=False,
                     day=day, on_day=[ORDER_TS])


def synth_timestamp_range(spark: SparkSession, tables_dir: str, n: int = 100_000, seed: int = SEED) -> DataFrame:
    """Delivery estimates and approval times spread over their profiled date ranges."""
    cols = ["order_estimated_delivery_date", "order_approved_at"]
    prof = _profile(spark, tables_dir, "shop_orders", cols)
    return _generate(spark, n, [("shop_orders", prof[c]) for c in cols], seed, "range", masked=False)


def synth_boolean(spark: SparkSession, tables_dir: str, n: int = 200_000, seed: int = SEED) -> DataFrame:
    """Late-delivery flags with the source's null rate and true share among non-nulls."""
    flags = delivered_late(read_table(spark, tables_dir, "shop_orders"))
    prof = _profile(spark, tables_dir, "shop_orders", table=flags)
    return _generate(spark, n, [("shop_orders", prof["delivered_late"])], seed, "flags", masked=True)


def synth_table(spark: SparkSession, tables_dir: str, n: int = 50_000, seed: int = SEED) -> DataFrame:
    """50,000 look-alike orders for the day after the latest purchase."""
    day = next_purchase_day(spark, tables_dir)
    orders = read_table(spark, tables_dir, "shop_orders")
    profile = profile_rows(profile_table(orders, "shop_orders", FOR_GENERATION))
    return synth.synth_table(spark, profile, n, seed, "shop_orders", day=day)
