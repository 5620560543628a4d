"""Validation and run-status jobs over the marketplace tables."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators import validate as v
from tabloom.plans.exploration import wallclock_sql
from tabloom.plans.catalog import DATASETS, ORDER_TS, specs_for_names
from tabloom.plans.generate import Zone, read_generated, zone_inventory
from tabloom.plans.ledger import dataset_status as status_table
from tabloom.plans.ledger import history_max_dates, next_batch_dates, read_ledger
from tabloom.sources.parquet import file_inventory, read_table, table_path

log = logging.getLogger(__name__)

STATUS_DAY = dt.date(2025, 12, 20)

# Declared parent-child key pairs: (child, foreign key, parent, parent key).
REFERENCES = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
]
ORDER_CHILDREN = ["order_items", "order_payments", "order_reviews"]
UNIQUE_KEYS = [
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
    ("shop_orders", "order_id"),
    ("order_reviews", "review_id"),
]
COMPOSITE_KEYS = [("order_items", ("order_id", "order_item_id")), ("order_payments", ("order_id", "payment_sequential"))]

CHECK_TEMPORAL_SQL = """
SELECT batch_date, count(*) AS rows,
       min(CAST(order_purchase_timestamp AS DATE)) AS first_date,
       max(CAST(order_purchase_timestamp AS DATE)) AS last_date,
       CAST(date_diff('day', min(CAST(order_purchase_timestamp AS DATE)), max(CAST(order_purchase_timestamp AS DATE))) AS INTEGER) AS span_days,
       CASE WHEN min(order_purchase_timestamp) IS NULL THEN NULL
            ELSE min(CAST(order_purchase_timestamp AS DATE)) = batch_date END AS passed
FROM shop_orders WHERE batch_date IS NOT NULL GROUP BY batch_date
"""

CHECK_REFERENTIAL_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS child, '{fk}' AS foreign_key, '{p}' AS parent,
       (SELECT count(*) FROM {c}) AS child_rows,
       (SELECT count(DISTINCT {fk}) + max(CASE WHEN {fk} IS NULL THEN 1 ELSE 0 END) FROM {c}) AS child_keys,
       (SELECT count(*) FROM {p}) AS parent_rows,
       (SELECT count(DISTINCT {pk}) + max(CASE WHEN {pk} IS NULL THEN 1 ELSE 0 END) FROM {p}) AS parent_keys,
       (SELECT count(*) FROM (SELECT DISTINCT {fk} AS k FROM {c}) ck
         WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pk} IS NOT DISTINCT FROM ck.k)) AS orphan_keys,
       (SELECT count(*) FROM (SELECT DISTINCT {fk} AS k FROM {c}) ck
         WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pk} IS NOT DISTINCT FROM ck.k)) = 0 AS passed"""
    for c, fk, p, pk in REFERENCES
)

CHECK_FANOUT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS child, (SELECT count(*) FROM {c}) AS child_rows, (SELECT count(*) FROM shop_orders) AS parent_rows,
       CASE WHEN (SELECT count(*) FROM shop_orders) = 0 THEN NULL
            ELSE (SELECT count(*) FROM {c}) / (SELECT count(*) FROM shop_orders) END AS ratio"""
    for c in ORDER_CHILDREN
)

CHECK_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT customer_zip_code_prefix AS k FROM customers),
     r AS (SELECT DISTINCT geolocation_zip_code_prefix AS k FROM geolocation),
     c AS (SELECT k FROM l INTERSECT SELECT k FROM r),
     s AS (SELECT (SELECT count(*) FROM l) AS left_keys, (SELECT count(*) FROM r) AS right_keys, (SELECT count(*) FROM c) AS common_keys)
SELECT left_keys, right_keys, common_keys,
       CASE WHEN right_keys = 0 THEN 0.0 ELSE common_keys / right_keys * 100.0 END AS coverage_pct,
       CASE WHEN right_keys > 0 AND common_keys / right_keys * 100.0 > 90 THEN 'excellent'
            WHEN right_keys > 0 AND common_keys / right_keys * 100.0 > 50 THEN 'partial' ELSE 'poor' END AS rating
FROM s
"""

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"""SELECT '{d}' AS dataset, '{k}' AS key_column, count(*) AS rows,
       count(DISTINCT {k}) + max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       count(*) - count(DISTINCT {k}) - max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS duplicates,
       count(*) - count(DISTINCT {k}) - max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) = 0 AS passed
FROM {d}"""
    for d, k in UNIQUE_KEYS
)

CHECK_UNIQUE_COMPOSITE_SQL = " UNION ALL ".join(
    f"""SELECT '{d}' AS dataset, (SELECT count(*) FROM {d}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {d})) AS distinct_keys,
       (SELECT count(*) FROM {d}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {d})) AS duplicates,
       (SELECT count(*) FROM {d}) = (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {d})) AS passed"""
    for d, keys in COMPOSITE_KEYS
)

ORPHAN_ORDER_LINES_SQL = """
SELECT i.order_id, count(*) AS lines
FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id IS NOT DISTINCT FROM i.order_id)
GROUP BY i.order_id
"""

LATE_ARRIVALS_SQL = """
SELECT batch_date, CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), batch_date) AS INTEGER) AS days_late,
       count(*) AS orders
FROM shop_orders
WHERE date_diff('day', CAST(order_purchase_timestamp AS DATE), batch_date) > 0
GROUP BY ALL
"""


_LEDGER_SQL = """
WITH datasets(dataset, dated) AS (VALUES {datasets}),
resets AS (SELECT dataset, max(executed_at) AS reset_at FROM generation_runs WHERE event = 'reset' GROUP BY dataset),
runs AS (
  SELECT DISTINCT g.* FROM generation_runs g LEFT JOIN resets r ON g.dataset = r.dataset
  WHERE g.event = 'run' AND (r.reset_at IS NULL OR g.executed_at > r.reset_at)),
last AS (
  SELECT dataset, max(synthetic_date) AS last_synthetic_date, max(execution_date) AS last_execution_date,
         count(*) AS run_count
  FROM runs GROUP BY dataset),
hist AS (
  SELECT 'shop_orders' AS dataset, max(CAST(order_purchase_timestamp AS DATE)) AS history_max_date FROM shop_orders
  UNION ALL
  SELECT 'order_items', max(CAST({shipping} AS DATE)) FROM order_items),
status AS (
  SELECT d.dataset, d.dated, l.last_synthetic_date, l.last_execution_date, coalesce(l.run_count, 0) AS run_count,
         h.history_max_date,
         CASE WHEN d.dated THEN coalesce(l.last_synthetic_date, h.history_max_date) + 1 END AS next_date
  FROM datasets d LEFT JOIN last l ON d.dataset = l.dataset LEFT JOIN hist h ON d.dataset = h.dataset)
""".format(
    datasets=", ".join(f"('{s.name}', {'true' if s.dated else 'false'})" for s in specs_for_names(DATASETS)),
    shipping=wallclock_sql("shipping_limit_date"),
)

NEXT_BATCH_DATE_SQL = _LEDGER_SQL + "SELECT dataset, last_synthetic_date, history_max_date, next_date FROM status"

DATASET_STATUS_SQL = _LEDGER_SQL + f"""
SELECT dataset, CASE WHEN run_count = 0 THEN 'never_generated' ELSE 'active' END AS status,
       last_synthetic_date, last_execution_date, run_count, next_date,
       (run_count = 0 OR last_execution_date < DATE '{STATUS_DAY.isoformat()}') AS can_generate_today
FROM status
"""


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch of orders: first and last purchase day and whether it starts on its date."""
    return v.check_temporal(read_table(spark, tables_dir, "shop_orders"), ORDER_TS)


def check_referential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan child keys of every declared parent-child pair."""
    return _union(
        v.check_referential(read_table(spark, tables_dir, c).select(fk), fk, read_table(spark, tables_dir, p).select(pk), pk, c, p)
        for c, fk, p, pk in REFERENCES
    )


def check_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows per order for the three child tables."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return _union(v.check_fanout(read_table(spark, tables_dir, c), orders, c) for c in ORDER_CHILDREN)


def check_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the geolocation prefixes the customers' prefixes cover."""
    return v.check_coverage(
        read_table(spark, tables_dir, "customers"), "customer_zip_code_prefix",
        read_table(spark, tables_dir, "geolocation"), "geolocation_zip_code_prefix",
    )


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate keys in the five id columns that must identify their rows."""
    return _union(v.check_unique(read_table(spark, tables_dir, d), [k], d) for d, k in UNIQUE_KEYS)


def check_unique_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate composite keys of the child tables."""
    return _union(v.check_unique(read_table(spark, tables_dir, d), list(keys), d) for d, keys in COMPOSITE_KEYS).drop(
        "key_column"
    )


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order keys used by order lines with no order, with their line counts."""
    return v.orphan_keys(read_table(spark, tables_dir, "order_items"), "order_id",
                         read_table(spark, tables_dir, "shop_orders"), "order_id")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders landing after their purchase day, per landing day and days late."""
    return v.late_arrivals(read_table(spark, tables_dir, "shop_orders"), ORDER_TS)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    specs = specs_for_names(DATASETS)
    tables = {s.name: read_table(spark, tables_dir, s.name) for s in specs if s.dated}
    return history_max_dates(tables, specs)


def next_batch_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day each dataset's next batch must generate."""
    ledger = read_ledger(spark, table_path(tables_dir, "generation_runs"))
    return next_batch_dates(spark, ledger, _history(spark, tables_dir), specs_for_names(DATASETS))


def dataset_status(spark: SparkSession, tables_dir: str, today: dt.date = STATUS_DAY) -> DataFrame:
    """Per dataset: generated or not, last dates, run count, next date, may run today."""
    ledger = read_ledger(spark, table_path(tables_dir, "generation_runs"))
    return status_table(spark, ledger, _history(spark, tables_dir), specs_for_names(DATASETS), today)


def report_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every generation check over the given tables as (check, subject, value, passed, detail).

    Each table's keys are counted once for all checks, so the report takes one pass for
    dates and one for keys.
    """
    temporal = v.check_temporal(tables["shop_orders"], ORDER_TS).select(
        F.lit("temporal").alias("check"), F.col("batch_date").cast("string").alias("subject"),
        F.col("span_days").cast("double").alias("value"), "passed",
        F.concat_ws(" ", F.lit("rows"), F.col("rows").cast("string"), F.lit("first"), F.col("first_date").cast("string"),
                    F.lit("last"), F.col("last_date").cast("string")).alias("detail"),
    )
    places = ("customers", "customer_zip_code_prefix"), ("geolocation", "geolocation_zip_code_prefix")
    kinds = {(t, k): f"{t}.{k}" for t, k in UNIQUE_KEYS} | dict.fromkeys(places, "postal prefix")
    kinds |= {(child, fk): kinds[parent, pk] for child, fk, parent, pk in REFERENCES}
    usage = v.key_usage([(kind, t, tables[t], column) for (t, column), kind in kinds.items()])
    used = {at: F.col(f"`{at[0]}.{at[1]}`") for at in kinds}
    count = lambda condition: F.count_if(condition).cast("double")
    rows = {t: F.coalesce(F.sum(used[t, c]), F.lit(0)).cast("double") for t, c in kinds}
    keys = {at: count(times > 0) for at, times in used.items()}
    whole = lambda number: number.cast("long").cast("string")

    def line(check, subject, value, passed, detail):
        texts = [F.lit(check).alias("check"), F.lit(subject).alias("subject")]
        return F.struct(*texts, value.alias("value"), passed.cast("boolean").alias("passed"), detail.alias("detail"))

    lines = []
    for child, fk, parent, pk in REFERENCES:
        orphans = count((used[child, fk] > 0) & (used[parent, pk] == 0))
        detail = F.concat_ws(" ", F.lit("child keys"), whole(keys[child, fk]), F.lit("parent keys"), whole(keys[parent, pk]))
        lines.append(line("referential", f"{child}.{fk}->{parent}", orphans, orphans == 0, detail))
    for child in ORDER_CHILDREN:
        detail = F.concat_ws(" ", whole(rows[child]), F.lit("rows per"), whole(rows["shop_orders"]))
        lines.append(line("fanout", child, F.try_divide(rows[child], rows["shop_orders"]), F.lit(None), detail))
    left, right = places
    share = F.coalesce(F.try_divide(count((used[left] > 0) & (used[right] > 0)), keys[right]) * 100, F.lit(0.0))
    rating = v.coverage_rating(share)
    lines.append(line("coverage", "customers/geolocation", share, rating == "excellent", rating))
    for dataset, key in UNIQUE_KEYS:
        repeats = rows[dataset] - keys[dataset, key]
        lines.append(line("unique", dataset, repeats, repeats == 0, F.lit(f"key {key}")))
    return temporal.unionByName(usage.agg(F.array(*lines).alias("lines")).select(F.inline("lines")))


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict row per check and subject over every batch of the output zone; the
    zone's file inventory and ledger status are logged alongside."""
    names = ["customers", "products", "sellers", "geolocation", "shop_orders", "order_items", "order_payments", "order_reviews"]
    tables = {n: read_table(spark, tables_dir, n) for n in names}
    inventory = file_inventory(spark, {n: table_path(tables_dir, n) for n in names})
    total = inventory.where(F.col("file_path").isNull()).first()
    status = dataset_status(spark, tables_dir).collect()
    log.info("output zone: %s rows in %.3f MiB", total["rows"], total["size_mib"])
    for row in status:
        log.info("ledger: %s %s next %s", row["dataset"], row["status"], row["next_date"])
    return report_rows(tables)


def zone_report(spark: SparkSession, zone: Zone, history: Mapping[str, DataFrame]) -> DataFrame:
    """One verdict row (check, subject, value, passed, detail) per check and subject over a zone's generated rows.

    A failed check doesn't keep the others from running. Datasets that the zone lacks aren't
    judged; generated rows that refer to one are compared with its history. The zone's files and
    the state of the ledger are logged alongside.
    """
    specs = specs_for_names(DATASETS)
    total = zone_inventory(spark, zone).where(F.col("file_path").isNull()).first()
    log.info("output zone: %s rows in %.3f MiB", total["rows"], total["size_mib"])
    last = history_max_dates({s.name: history[s.name] for s in specs if s.dated}, specs)
    for row in status_table(spark, read_ledger(spark, zone.ledger_path), last, specs, dt.date.today()).collect():
        log.info("ledger: %s %s next %s", row["dataset"], row["status"], row["next_date"])
    generated = {s.name: read_generated(spark, zone, s.name) for s in specs}
    judged = F.regexp_extract(F.regexp_replace("subject", "^customers/", ""), "^[a-z_]+", 0)
    judged = F.when(F.col("check") == "temporal", "shop_orders").otherwise(judged)
    report = report_rows({name: history[name] if df is None else df for name, df in generated.items()})
    return report.where(judged.isin([name for name, df in generated.items() if df is not None]))
