"""Incremental generation: daily batches, related tables and backfills.

Profiles are computed on the cluster over the whole history and only the bounded profile
reaches the driver, where it becomes literal expressions over ``range``.  Foreign keys
are equi-joins against indexed parent pools.

Every batch, dated or not, lies in a folder ``batch_date=<day>/run=<run>``.  The ledger says
where: a batch exists from the moment its entry is appended, after its files are written.
What a stopped run left is never read, and its rerun replaces it or writes beside it.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.concurrency import map_concurrently
from tabloom.functions.rand import uniform, uniform_index
from tabloom.operators.keys import (
    BROADCAST_POOL_ROWS,
    EmptyPoolError,
    attach_key,
    dense_index,
    index_pool,
    key_pool,
    recent_order,
    recency_split,
)
from tabloom.operators.profile import FOR_GENERATION, max_calendar_date, profile_rows, profile_table
from tabloom.operators.synth import RowCoords, synth_columns, synth_table
from tabloom.plans.catalog import BACKFILL_RATIOS, MARKETPLACE, ORDER_TABLES, ORDER_TS, DatasetSpec, by_level
from tabloom.plans.ledger import append_ledger_rows, dataset_status, effective_runs, read_ledger, record_run, recorded_batches, status_of
from tabloom.sources.parquet import file_inventory, union_batches, write_daily_batch

log = logging.getLogger(__name__)

# The folders of a batch, and the run of one that its day alone identifies.
BATCH_COLUMNS = ["batch_date", "run"]
DAY_RUN = "day"

RUN_SCHEMA = "dataset string, status string, batch_date date, rows bigint"
RELATED_SCHEMA = "dataset string, status string, rows bigint, batch_date date, error string"


@dataclass(frozen=True)
class Zone:
    """Where generated batches and the ledger live."""

    output_root: str
    ledger_path: str

    def dataset_root(self, dataset: str) -> str:
        return f"{self.output_root.rstrip('/')}/{dataset}"

    def batch_path(self, dataset: str, day: dt.date, run: str = DAY_RUN) -> str:
        return f"{self.dataset_root(dataset)}/batch_date={day.isoformat()}/run={run}"


def read_generated(spark: SparkSession, zone: Zone, dataset: str) -> DataFrame | None:
    """Everything generated so far for a dataset, or None before its first recorded batch.

    Each batch is read from the folder that its latest ledger entry names, so that appending
    an entry moves a batch to another place at once. Batches without an entry don't count.
    """
    where = recorded_batches(read_ledger(spark, zone.ledger_path), dataset)
    folders = sorted(r.folder for r in where.select("folder").distinct().collect())
    parts = [
        spark.read.parquet(zone.dataset_root(folder)).join(where.where(F.col("folder") == folder), BATCH_COLUMNS, "left_semi")
        for folder in folders
    ]
    return union_batches(parts) if parts else None


def zone_inventory(spark: SparkSession, zone: Zone) -> DataFrame:
    """Rows, columns and MiB of each file in the folders that hold batches, and in total."""
    ledger = read_ledger(spark, zone.ledger_path)
    folders = {r.folder for name in MARKETPLACE for r in recorded_batches(ledger, name).select("folder").distinct().collect()}
    return file_inventory(spark, {folder: zone.dataset_root(folder) for folder in sorted(folders)})


def write_batch(df: DataFrame, zone: Zone, spec: DatasetSpec, day: dt.date, run: str = DAY_RUN) -> str:
    """Write one run's rows as its batch, replacing only that batch."""
    path = zone.batch_path(spec.name, day, run)
    df.drop(*BATCH_COLUMNS).write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


def run_of(ledger: DataFrame, spec: DatasetSpec, executed_at: dt.datetime) -> str:
    """Name of a dataset's next run. The day names a dated batch; others go by time and number, so that each is kept."""
    if spec.dated:
        return DAY_RUN
    number = ledger.where((F.col("event") == "run") & (F.col("dataset") == spec.name)).count() + 1
    return f"at{executed_at:%H%M%S}-{number}"


def parent_rows(spark: SparkSession, name: str, history: Mapping[str, DataFrame], zone: Zone | None) -> DataFrame:
    """The generated rows of a parent if there are any, else its history."""
    generated = read_generated(spark, zone, name) if zone is not None else None
    return history[name] if generated is None else generated


def parent_pools(
    spark: SparkSession, spec: DatasetSpec, history: Mapping[str, DataFrame], zone: Zone | None
) -> dict[str, DataFrame]:
    """Per foreign key: the generated parent keys if any exist, else the historical ones;
    'recent' pools carry each key's latest timestamp."""
    pools = {}
    for link in spec.parents:
        dep = link.dependency
        hist = history[link.parent]
        gen = read_generated(spark, zone, link.parent) if zone is not None else None
        gen = gen if gen is not None else hist.limit(0)
        if dep.strategy == "recent" and dep.order_by:
            key = F.col(dep.parent_key)
            side = gen if not gen.where(key.isNotNull()).isEmpty() else hist
            if side is hist and hist.where(key.isNotNull()).isEmpty():
                raise EmptyPoolError(f"no {dep.parent_key} on either the generated or the history side")
            pools[dep.foreign_key] = (
                side.where(key.isNotNull()).groupBy(dep.parent_key).agg(F.max(dep.order_by).alias(dep.order_by))
            )
        else:
            pools[dep.foreign_key] = key_pool(gen, hist, dep.parent_key)
    return pools


def collected_profiles(history: Mapping[str, DataFrame], datasets: Sequence[str]) -> dict[str, list]:
    """What generation needs to know of each dataset's history: a row per column."""
    return dict(zip(datasets, map_concurrently(lambda t: profile_rows(profile_table(history[t], t, FOR_GENERATION)), datasets)))


def generate_day(
    spark: SparkSession,
    spec: DatasetSpec,
    history: Mapping[str, DataFrame],
    n: int,
    day: dt.date | None,
    seed: int,
    zone: Zone | None = None,
    run_tag: str | None = None,
    with_keys: bool = True,
    profiles: Mapping[str, list] | None = None,
) -> DataFrame:
    """``n`` rows of one dataset for one day, or for the run that ``run_tag`` names, foreign keys filled.

    ``profiles`` has the collected profiles of datasets that needn't be profiled again.
    """
    if spec.generator == "postal_region":
        from tabloom.plans.parents import geolocation_rows

        link = spec.parents[0]
        parent = parent_rows(spark, link.parent, history, zone)
        rows = geolocation_rows(spark, parent, history["postal_regions"], n, seed, link.dependency.parent_key, history[spec.name])
        return rows.select(*[f.name for f in history[spec.name].schema.fields])
    profile = (profiles or {}).get(spec.name) or profile_rows(profile_table(history[spec.name], spec.name, FOR_GENERATION))
    rows = synth_table(spark, profile, n, seed, spec.name, day=day, run_tag=run_tag, keep_row_no=True,
                       overrides={spec.batch_column: F.lit(day)} if day is not None else None)
    if with_keys and spec.parents:
        pools = parent_pools(spark, spec, history, zone)
        for i, link in enumerate(spec.parents):
            dep = link.dependency
            rows = attach_key(rows, "row_no", n, pools[dep.foreign_key], dep, seed + 7919 * (i + 1))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in history[spec.name].schema.fields])


def synth_increment(
    spark: SparkSession,
    spec: DatasetSpec,
    history: Mapping[str, DataFrame],
    zone: Zone,
    today: dt.date,
    executed_at: dt.datetime,
    n: int | None = None,
    force: bool = False,
    seed: int = 0,
    with_keys: bool = False,
) -> DataFrame:
    """Generate, write and record one dataset's next batch unless it already ran today.

    The batch of a dated dataset belongs to its next date; that of an undated one to the
    date and time of the run.  Returns one status row (dataset, status, batch_date, rows).
    """
    n = spec.daily_rows if n is None else n
    ledger = read_ledger(spark, zone.ledger_path)
    st = status_of(spark, ledger, history.get(spec.name), spec, today)
    if not st["can_generate_today"] and not force:
        return spark.createDataFrame([(spec.name, "skipped", None, 0)], RUN_SCHEMA)
    day, run = st["next_date"] if spec.dated else None, run_of(ledger, spec, executed_at)
    tag = None if spec.dated else f"{executed_at.date()} {run}"
    df = generate_day(spark, spec, history, n, day, seed, zone, run_tag=tag, with_keys=with_keys)
    path = write_batch(df, zone, spec, day or executed_at.date(), run)
    record_run(spark, zone.ledger_path, spec.name, day, executed_at, n, path)
    return spark.createDataFrame([(spec.name, "generated", day, n)], RUN_SCHEMA)


def synth_related_tables(
    spark: SparkSession,
    history: Mapping[str, DataFrame],
    zone: Zone,
    today: dt.date,
    executed_at: dt.datetime,
    rows: Mapping[str, int] | None = None,
    seed: int = 0,
    datasets: Sequence[str] = ORDER_TABLES,
    force: bool = False,
    profiles: Mapping[str, list] | None = None,
) -> DataFrame:
    """One day of orders and their children, parents first, every foreign key drawn from
    the generated parents of this run.

    Datasets of one dependency level are independent, so they are generated and written
    side by side; their ledger rows are appended together after their writes.  A
    failure is reported per dataset and does not stop unrelated tables. After a stop, a
    rerun on the same day gives the missing children the day of the orders that the ledger
    has. ``force`` generates another day, or another run of undated datasets, for those that
    already ran today; earlier batches stay.
    """
    rows = dict(rows or {})
    results: dict[str, tuple] = {}
    run_day: list[dt.date] = []  # undated children land with the orders of this run
    ledger = read_ledger(spark, zone.ledger_path)
    no_history = spark.createDataFrame([], "dataset string, history_max_date date")
    states = {r.dataset: r for r in dataset_status(spark, ledger, no_history, [MARKETPLACE[d] for d in datasets], today).collect()}

    def run(name: str):
        spec, state = MARKETPLACE[name], states[name]
        n = rows.get(name, spec.daily_rows)
        try:
            next_day = state.next_date
            if spec.dated and next_day is None:
                next_day = history[name].agg(F.date_add(max_calendar_date(history[name], spec.date_column), 1)).first()[0]
            if not state.can_generate_today and not force:
                if name == "shop_orders":
                    run_day.append(state.last_synthetic_date)
                return (name, "skipped", 0, next_day, None), None
            day = next_day if spec.dated else (run_day[0] if run_day else today)
            run = run_of(ledger, spec, executed_at)
            tag = None if spec.dated else f"{day} {run}"
            df = generate_day(spark, spec, history, n, day, seed, zone, run_tag=tag, profiles=profiles)
            path = write_batch(df, zone, spec, day, run)
            return (name, "success", n, day, None), (name, "run", day if spec.dated else None, executed_at.date(), executed_at, n, path)
        except Exception as exc:
            log.exception("generation of %s failed", name)
            return (name, "failed", 0, None, str(exc)), None

    ordered = by_level(datasets)
    for level in sorted({MARKETPLACE[n].level for n in ordered}):
        names = [n for n in ordered if MARKETPLACE[n].level == level]
        done = map_concurrently(run, names)
        results |= {row[0]: row for row, _ in done}
        if entries := [entry for _, entry in done if entry is not None]:
            append_ledger_rows(spark, zone.ledger_path, entries)
        run_day += [row[3] for row, entry in done if entry is not None and row[0] == "shop_orders"]
    return spark.createDataFrame([results[n] for n in datasets], RELATED_SCHEMA)


# ----------------------------------------------------------------------------- backfill


def _days_frame(spark: SparkSession, day_indexes: Sequence[int], per_day: int, start: dt.date) -> DataFrame:
    """One row per (day, slot) for the listed day indexes: day_idx, slot, day."""
    n = len(day_indexes) * per_day
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(n / 1_000_000))
    days = F.array(*[F.lit(int(i)) for i in day_indexes])
    return (
        spark.range(0, n, 1, parts)
        .select(
            F.element_at(days, (F.floor(F.col("id") / per_day) + 1).cast("int")).cast("bigint").alias("day_idx"),
            (F.col("id") % per_day).alias("slot"),
        )
        .withColumn("day", F.date_add(F.lit(start), F.col("day_idx").cast("int")))
    )


def _attach_pool(frame: DataFrame, pool: DataFrame, key: str, out: str, per_day: int, seed: int, tag: str) -> DataFrame:
    """Fill ``out`` from a parent pool: each day takes ``per_day`` consecutive keys of a
    seeded random permutation of the pool from a random start (distinct within the day),
    or uniform draws with replacement when the pool is smaller than a day's need."""
    size = pool.count()
    if size == 0:
        raise EmptyPoolError(f"no parent key for {out}")
    indexed = index_pool(pool.select(key), key, seed).select(F.col(key).alias(out), F.col("idx").alias("_pos"))
    if per_day <= size:
        start = uniform_index(uniform(seed, tag, "offset", F.col("day_idx")), size)
        pos = F.pmod(start + F.col("slot"), F.lit(size))
    else:
        pos = uniform_index(uniform(seed, tag, "draw", F.col("day_idx"), F.col("slot")), size)
    side = F.broadcast(indexed) if size <= BROADCAST_POOL_ROWS else indexed
    return frame.withColumn("_pos", pos.cast("bigint")).join(side, "_pos").drop("_pos")


def _generated_orders(spark, profile, start, day_indexes, r, customers: DataFrame, seed) -> DataFrame:
    spec = MARKETPLACE["shop_orders"]
    frame = _days_frame(spark, day_indexes, r, start)
    link = spec.parents[0].dependency
    frame = _attach_pool(frame, customers.select(link.parent_key).where(F.col(link.parent_key).isNotNull()).distinct(),
                         link.parent_key, "_fk_customer_id", r, seed + 1, "customer_id")
    at = RowCoords(F.col("slot"), F.col("day").cast("string"), F.col("day"))
    return synth_columns(frame, profile, seed, spec.name, at,
                         overrides={"customer_id": F.col("_fk_customer_id"), spec.batch_column: F.col("day")})


def _written_orders(spark: SparkSession, zone: Zone, start: dt.date, days: int) -> tuple[DataFrame, list[int]]:
    """(_fk_order_id, _age) of the orders that the zone holds for these days, and how many it has up to each day.

    ``_age`` counts from the oldest order. Ranking runs per day and hour, so no day is one task.
    """
    stored = read_generated(spark, zone, "shop_orders").select("order_id", ORDER_TS, F.datediff("batch_date", F.lit(start)).alias("day_idx"))
    stored = stored.where(F.col("day_idx").between(0, days - 1) & F.col("order_id").isNotNull())
    counts = {r.day_idx: r["count"] for r in stored.groupBy("day_idx").count().collect()}
    upto = list(accumulate(counts.get(i, 0) for i in range(days)))
    bucket, order = recent_order(ORDER_TS, "order_id", *recency_split(stored, ORDER_TS, "order_id", ["day_idx"]))
    ranked = dense_index(stored, bucket, order, index_col="_rank", group=["day_idx"])
    return ranked.select(F.col("order_id").alias("_fk_order_id"), (_of_day(upto) - 1 - F.col("_rank")).alias("_age")), upto


def _of_day(values: Sequence[int]) -> Column:
    """The value that belongs to the row's day."""
    return F.element_at(F.array(*[F.lit(v).cast("bigint") for v in values]), (F.col("day_idx") + 1).cast("int"))


def _generated_children(spark, name, profile, start, day_indexes, per_day, orders, upto, others, seed) -> DataFrame:
    """Children of the written orders: slot j of day k takes the j-th most recent order
    up to day k, or a uniform draw among them when a day needs more keys than
    there are orders so far; ``others`` has the rows of the other parents."""
    spec = MARKETPLACE[name]
    frame = _days_frame(spark, day_indexes, per_day, start)
    if not all(upto[i] for i in day_indexes):
        raise EmptyPoolError(f"no order for the first day of {name}")
    pool = _of_day(upto)
    pos = F.when(F.lit(per_day) <= pool, F.col("slot")).otherwise(
        uniform_index(uniform(seed, name, "order", F.col("day_idx"), F.col("slot")), pool)
    )
    frame = frame.withColumn("_age", pool - 1 - pos).join(orders, "_age")
    overrides: dict[str, Column] = {"order_id": F.col("_fk_order_id")}
    for i, link in enumerate(spec.parents[1:]):
        dep = link.dependency
        pool = others[link.parent].select(dep.parent_key).where(F.col(dep.parent_key).isNotNull()).distinct()
        frame = _attach_pool(frame, pool, dep.parent_key, f"_fk_{dep.foreign_key}", per_day, seed + 31 * (i + 2), dep.foreign_key)
        overrides[dep.foreign_key] = F.col(f"_fk_{dep.foreign_key}")
    at = RowCoords(F.col("slot"), F.col("day").cast("string"), F.col("day"))
    cols = {p["name"] for p in profile}
    if spec.batch_column in cols:
        overrides[spec.batch_column] = F.col("day")
    out = synth_columns(frame, profile, seed, name, at, overrides=overrides, keep=["day_idx"])
    if spec.batch_column not in cols:
        out = out.withColumn(spec.batch_column, F.date_add(F.lit(start), F.col("day_idx").cast("int")))
    return out


def recorded_days(ledger: DataFrame, dataset: str, start: dt.date, end: dt.date) -> set[dt.date]:
    """Days of a dataset already recorded (after its latest reset) within [start, end]."""
    rows = (
        effective_runs(ledger)
        .where((F.col("dataset") == dataset) & F.col("synthetic_date").between(F.lit(start), F.lit(end)))
        .select("synthetic_date").distinct().collect()
    )
    return {r[0] for r in rows}


def backfill_sizes(orders_per_day: int) -> dict[str, int]:
    return {t: int(math.floor(BACKFILL_RATIOS[t] * orders_per_day)) for t in ORDER_TABLES}


def synth_backfill(
    spark: SparkSession,
    history: Mapping[str, DataFrame],
    zone: Zone,
    start: dt.date,
    days: int,
    orders_per_day: int,
    executed_at: dt.datetime,
    seed: int = 0,
    profiles: Mapping[str, list] | None = None,
) -> DataFrame:
    """Generate ``days`` consecutive daily batches of the four order tables.

    Each table is one job over ``range(days x daily size)`` written with one partitioned
    write; rows are rebalanced on the date, so each day lands in right-sized files and
    needs no later merge.  Days already in the ledger are skipped, so a stopped backfill
    resumes where it stopped, and a partly written day is rewritten whole.  Children take
    their order keys from the orders that the zone holds for that day or before, whichever run
    wrote them.
    Returns (dataset, batch_date, rows) as written.
    """
    end = start + dt.timedelta(days=days - 1)
    sizes = backfill_sizes(orders_per_day)
    profiles = profiles or collected_profiles(history, ORDER_TABLES)
    ledger = read_ledger(spark, zone.ledger_path)
    todo = {}
    for t in ORDER_TABLES:
        done = recorded_days(ledger, t, start, end)
        todo[t] = [i for i in range(days) if start + dt.timedelta(days=i) not in done]
    if todo["shop_orders"]:
        customers = parent_rows(spark, "customers", history, zone)
        orders = _generated_orders(spark, profiles["shop_orders"], start, todo["shop_orders"], sizes["shop_orders"], customers, seed)
        _write_backfill_table(spark, zone, "shop_orders", orders, start, todo["shop_orders"], sizes, executed_at)
    children = [t for t in ORDER_TABLES if t != "shop_orders" and todo[t]]
    if children:
        orders, upto = _written_orders(spark, zone, start, days)
        orders = orders.persist(StorageLevel.MEMORY_AND_DISK)  # every child table joins them
        try:
            others = {p: parent_rows(spark, p, history, zone) for p in ("products", "sellers")}
            for t in children:
                df = _generated_children(spark, t, profiles[t], start, todo[t], sizes[t], orders, upto, others, seed)
                _write_backfill_table(spark, zone, t, df.drop("day_idx"), start, todo[t], sizes, executed_at)
        finally:
            orders.unpersist()
    return backfill_counts(spark, zone, start, end)


def _write_backfill_table(spark, zone, name, df, start, day_indexes, sizes, executed_at) -> None:
    """One partitioned write of a table's days, then their ledger rows."""
    write_daily_batch(df.withColumn("run", F.lit(DAY_RUN)), zone.dataset_root(name), *BATCH_COLUMNS)
    written = [start + dt.timedelta(days=i) for i in day_indexes]
    append_ledger_rows(
        spark, zone.ledger_path,
        [(name, "run", d, executed_at.date(), executed_at, sizes[name], zone.batch_path(name, d)) for d in written],
    )


def backfill_counts(spark: SparkSession, zone: Zone, start: dt.date, end: dt.date) -> DataFrame:
    """(dataset, batch_date, rows) of the order tables' output within [start, end]."""
    parts = []
    for t in ORDER_TABLES:
        df = read_generated(spark, zone, t)
        if df is None:
            continue
        parts.append(
            df.where(F.col("batch_date").between(F.lit(start), F.lit(end)))
            .groupBy("batch_date").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(t).alias("dataset"), "batch_date", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backfill_integrity(spark: SparkSession, zone: Zone, start: dt.date, end: dt.date) -> DataFrame:
    """Per child table and day: rows, distinct order keys with no generated order, and
    rows whose order lands on a later day than the child."""
    orders = read_generated(spark, zone, "shop_orders")
    parents = orders.groupBy("order_id").agg(F.min("batch_date").alias("_order_day"))
    counts = backfill_counts(spark, zone, start, end)
    parts = [
        counts.where(F.col("dataset") == "shop_orders").select(
            "dataset", "batch_date", "rows", F.lit(0).cast("bigint").alias("orphan_keys"), F.lit(0).cast("bigint").alias("future_refs")
        )
    ]
    for t in ORDER_TABLES[1:]:
        child = read_generated(spark, zone, t).where(F.col("batch_date").between(F.lit(start), F.lit(end)))
        joined = child.select("batch_date", "order_id").join(parents, "order_id", "left")
        parts.append(
            joined.groupBy("batch_date").agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count_distinct(F.when(F.col("_order_day").isNull(), F.col("order_id"))).cast("bigint").alias("orphan_keys"),
                F.count_if(F.col("_order_day") > F.col("batch_date")).cast("bigint").alias("future_refs"),
            ).select(F.lit(t).alias("dataset"), "batch_date", "rows", "orphan_keys", "future_refs")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
