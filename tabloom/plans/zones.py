"""Whole output zones: the daily run over all datasets, and filling an empty zone from nothing."""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.concurrency import map_concurrently
from tabloom.plans.catalog import DATASETS, MARKETPLACE, ORDER_TABLES
from tabloom.plans.generate import (
    BATCH_COLUMNS,
    DAY_RUN,
    Zone,
    collected_profiles,
    read_generated,
    recorded_days,
    synth_backfill,
    synth_related_tables,
    zone_inventory,
)
from tabloom.plans.ledger import LEDGER_SCHEMA, append_ledger_rows, read_ledger, recorded_batches
from tabloom.sources.files import list_names, remove_own_output

log = logging.getLogger(__name__)

# Rows of each dataset in a daily run over all of them.
DAILY_ROWS = {
    "products": 10_000, "sellers": 3_000, "customers": 52_000, "geolocation": 5_000,
    "shop_orders": 315_000, "order_items": 620_000, "order_payments": 315_000, "order_reviews": 250_000,
}
# Rows of the datasets that a new zone starts from.
BASE_ROWS = {"products": 50_000, "sellers": 10_000, "customers": 500_000, "geolocation": 10_000}
# Rows to a file of consolidated batches.
FILE_ROWS = 4_000_000

DAILY_SCHEMA = "dataset string, level int, status string, rows bigint, batch_date date, orphan_keys bigint"
SUMMARY_SCHEMA = "dataset string, rows bigint, days bigint, first_date date, last_date date, orphan_keys bigint"


def missing_parents(spark: SparkSession, zone: Zone, dataset: str, rows: DataFrame) -> int:
    """Distinct non-null foreign keys of some rows that no generated parent has, over all foreign keys."""
    missing = 0
    for link in MARKETPLACE[dataset].parents:
        fk, pk = link.dependency.foreign_key, link.dependency.parent_key
        keys = rows.select(F.col(fk).alias("key")).where("key is not null").distinct()
        parents = read_generated(spark, zone, link.parent)
        if parents is not None:
            keys = keys.join(parents.select(F.col(pk).cast(rows.schema[fk].dataType).alias("key")).distinct(), "key", "left_anti")
        missing += keys.count()
    return missing


def generate_all_datasets(
    spark: SparkSession,
    history: Mapping[str, DataFrame],
    zone: Zone,
    today: dt.date,
    executed_at: dt.datetime,
    rows: Mapping[str, int] | None = None,
    seed: int = 0,
    force: bool = False,
    profiles: Mapping[str, list] | None = None,
) -> DataFrame:
    """One batch of every dataset, level by level, so that children build on parents of the same run.

    Datasets that already ran today are skipped unless forced; a forced run adds batches and
    keeps the earlier ones. One that fails doesn't stop the others. Returns a row per dataset:
    level, status, rows written, batch date (null when skipped), and how many distinct foreign
    keys of the written rows no generated parent has.
    """
    done = synth_related_tables(spark, history, zone, today, executed_at, dict(DAILY_ROWS) | dict(rows or {}), seed, DATASETS, force, profiles).collect()
    entries = read_ledger(spark, zone.ledger_path).where((F.col("event") == "run") & (F.col("executed_at") == F.lit(executed_at).cast("timestamp_ntz")))
    paths = {r.dataset: r.output_path for r in entries.collect()}

    def report(r):
        orphans = missing_parents(spark, zone, r.dataset, spark.read.parquet(paths[r.dataset])) if r.status == "success" else 0
        return r.dataset, MARKETPLACE[r.dataset].level, r.status, r.rows, None if r.status == "skipped" else r.batch_date, orphans

    return spark.createDataFrame(map_concurrently(report, done), DAILY_SCHEMA)


def consolidate(spark: SparkSession, zone: Zone, dataset: str, executed_at: dt.datetime, own: Sequence[dt.date]) -> None:
    """Merge a dataset's daily batches into few large files, each for a range of days.

    The merged files are written beside the batches and checked. One append to the ledger then
    makes readers take them instead of the small files. Of these, only the ``own`` days, which
    the calling run wrote itself, are removed; those of earlier runs stay unread.
    """
    batches = recorded_batches(read_ledger(spark, zone.ledger_path), dataset).where((F.col("folder") == dataset) & (F.col("run") == DAY_RUN))
    counted = lambda df: {tuple(r[:2]): r[2] for r in df.groupBy(*BATCH_COLUMNS).count().collect()}
    if batches.isEmpty():
        return
    rows = spark.read.parquet(zone.dataset_root(dataset)).join(batches, BATCH_COLUMNS, "left_semi")
    small = counted(rows)
    folder = f"{dataset}-merged-{executed_at:%Y%m%d%H%M%S}"
    files = max(1, math.ceil(sum(small.values()) / FILE_ROWS))
    rows.repartitionByRange(files, "batch_date").write.mode("overwrite").option("compression", "snappy").parquet(zone.dataset_root(folder))
    if counted(spark.read.parquet(zone.dataset_root(folder))) != small:
        raise RuntimeError(f"merged files of {dataset} differ from its batches")
    place = lambda day, run: f"{zone.dataset_root(folder)}/batch_date={day}/run={run}"
    append_ledger_rows(spark, zone.ledger_path, [(dataset, "merge", day, executed_at.date(), executed_at, n, place(day, run)) for (day, run), n in small.items()])
    for day in own:
        remove_own_output(spark, zone.batch_path(dataset, day))


def bootstrap_marketplace(
    spark: SparkSession,
    history: Mapping[str, DataFrame],
    zone: Zone,
    start: dt.date,
    executed_at: dt.datetime,
    days: int = 409,
    orders_per_day: int = 24_400,
    base_rows: Mapping[str, int] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Fill an empty zone: base datasets first, then the order tables day by day, consolidated at the end.

    ``history`` only lends its profiles; all keys come from generated rows. What the ledger
    already has is kept, so that a second call completes a stopped one and doubles nothing.
    Returns a row per dataset as read from the zone: rows, batch days (null for base datasets),
    and distinct foreign keys without a generated parent.
    """
    if not list_names(spark, zone.ledger_path):
        spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(zone.ledger_path)
    sizes = dict(BASE_ROWS) | dict(base_rows or {})
    profiles = collected_profiles(history, [t for t in DATASETS if MARKETPLACE[t].generator == "profile"])
    base = [t for t in sizes if read_generated(spark, zone, t) is None]
    if base:
        made = synth_related_tables(spark, history, zone, executed_at.date(), executed_at, sizes, seed, base, True, profiles).collect()
        if failed := [f"{r.dataset}: {r.error}" for r in made if r.status == "failed"]:
            raise RuntimeError("; ".join(failed))
    end = start + dt.timedelta(days=days - 1)
    ledger = read_ledger(spark, zone.ledger_path)
    before = {t: recorded_days(ledger, t, start, end) for t in ORDER_TABLES}
    synth_backfill(spark, history, zone, start, days, orders_per_day, executed_at, seed, profiles)
    each_day = [start + dt.timedelta(days=i) for i in range(days)]
    for t in ORDER_TABLES:
        consolidate(spark, zone, t, executed_at, [d for d in each_day if d not in before[t]])
    for r in zone_inventory(spark, zone).collect():
        log.info("%s: %s rows, %s columns, %.3f MiB", r.file_path or "total", r.rows, r.columns, r.size_mib)


    def summary(t: str):
        rows = read_generated(spark, zone, t)
        counts = rows.agg(F.count("*"), F.count_distinct("batch_date"), F.min("batch_date"), F.max("batch_date")).first()
        return t, counts[0], *(counts[1:] if t in ORDER_TABLES else (None,) * 3), missing_parents(spark, zone, t, rows)

    return spark.createDataFrame(map_concurrently(summary, DATASETS), SUMMARY_SCHEMA)
