"""Whole zones: daily runs over all datasets, bootstraps, repaired history and drift."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabloom.plans import checks, drift, generate, repair, zones
from tabloom.plans.catalog import DATASETS, ORDER_TABLES
from tabloom.plans.ledger import LEDGER_SCHEMA, read_ledger
from tabloom.sources.parquet import read_table

TODAY, AT = dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, 8)
ROWS = {"products": 30, "sellers": 10, "customers": 80, "geolocation": 20, "shop_orders": 60, "order_items": 100, "order_payments": 60, "order_reviews": 40}


@pytest.fixture(scope="module")
def history(spark, small_dir):
    return {t: read_table(spark, small_dir, t) for t in (*DATASETS, "postal_regions")}


@pytest.fixture
def zone(spark, tmp_path):
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(str(tmp_path / "ledger"))
    return generate.Zone(str(tmp_path / "out"), str(tmp_path / "ledger"))


def sizes(spark, zone):
    return {t: generate.read_generated(spark, zone, t).count() for t in DATASETS}


def test_forced_runs_add_batches(spark, history, zone):
    run = lambda force=False: {r.dataset: r for r in zones.generate_all_datasets(spark, history, zone, TODAY, AT, ROWS, 3, force).collect()}
    first, second = run(), run()
    assert {t: (r.status, r.rows, r.orphan_keys) for t, r in first.items()} == {t: ("success", n, 0) for t, n in ROWS.items()}
    assert {(r.status, r.rows, r.batch_date) for r in second.values()} == {("skipped", 0, None)}
    # the forced run has the same time, and still keeps the earlier batches
    third = run(True)
    assert third["shop_orders"].batch_date == first["shop_orders"].batch_date + dt.timedelta(days=1)
    assert sizes(spark, zone) == {t: 2 * n for t, n in ROWS.items()} and not any(r.orphan_keys for r in third.values())
    report = checks.zone_report(spark, zone, history).collect()
    assert len(report) == 17 and all(r.passed is not False for r in report)


def test_backfill_follows_an_undated_batch(spark, history, zone):
    spec = generate.MARKETPLACE["order_payments"]
    assert generate.synth_increment(spark, spec, history, zone, TODAY, AT, n=15).first().status == "generated"
    # left by a stopped run: it has no entry, so it isn't there
    history["order_payments"].limit(9).write.parquet(zone.batch_path("order_payments", TODAY, "at070000-9"))
    generate.synth_backfill(spark, history, zone, TODAY - dt.timedelta(days=1), 2, 10, AT)
    assert generate.read_generated(spark, zone, "order_payments").count() == 15 + 20


def test_bootstrap_fills_a_zone_once(spark, history, tmp_path):
    zone = generate.Zone(str(tmp_path / "out"), str(tmp_path / "state" / "ledger"))
    base = {"products": 20, "sellers": 5, "customers": 50, "geolocation": 8}
    start = dt.date(2025, 10, 15)
    run = lambda days, at: {r.dataset: tuple(r[1:]) for r in zones.bootstrap_marketplace(spark, history, zone, start, at, days, 10, base, 4).collect()}
    want = lambda days: {t: (n, None, None, None, 0) for t, n in base.items()} | {
        t: (n * days, days, start, start + dt.timedelta(days=days - 1), 0) for t, n in zip(ORDER_TABLES, (10, 20, 10, 8))
    }
    assert run(3, AT) == want(3)
    assert run(3, AT + dt.timedelta(days=1)) == want(3)
    assert run(4, AT + dt.timedelta(days=2)) == want(4)
    small = list((tmp_path / "out" / "shop_orders").rglob("*.parquet"))
    assert not small, "the daily files are gone once they are merged"
    events = read_ledger(spark, zone.ledger_path).groupBy("event").count().collect()
    assert {r.event for r in events} == {"run", "merge"}


def test_repair_leaves_consistent_tables(spark, history, tmp_path):
    tables = {t: history[t] for t in repair.KEYS}
    # made up for the test: a customer that is lost, one without an id, and a seller that stands in the table many times
    lost = tables["shop_orders"].groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").first().customer_id
    customers = tables["customers"].where(F.col("customer_id") != lost)
    tables["customers"] = customers.union(customers.limit(2).withColumn("customer_id", F.lit(None).cast("string")))
    tables["sellers"] = tables["sellers"].union(tables["sellers"].limit(1).crossJoin(spark.range(500)).drop("id"))
    got = {(r.dataset, r.outcome): r.rows for r in repair.repair_history(spark, tables, str(tmp_path / "one")).collect()}
    assert len(got) == 21 and all(sum(got[t, o] for o in repair.OUTCOMES) == df.count() for t, df in tables.items())
    assert got["customers", "duplicate"] == 1 and got["sellers", "duplicate"] == 500

    orders, kept_customers = tables["shop_orders"].collect(), {r.customer_id for r in tables["customers"].collect()}
    sound = [r for r in orders if r.customer_id in kept_customers]
    assert got["shop_orders", "orphan"] == len(orders) - len(sound) > 0
    kept = {t: spark.read.parquet(str(tmp_path / "one" / t / "outcome=kept")) for t in tables}
    latest = {}
    for r in sound:
        latest[r.order_id] = max(latest.get(r.order_id, r.batch_date), r.batch_date)
    assert {r.order_id: r.batch_date for r in kept["shop_orders"].collect()} == latest and got["shop_orders", "kept"] == len(latest)
    payments = tables["order_payments"].collect()
    assert got["order_payments", "orphan"] == sum(r.order_id not in latest for r in payments)
    assert kept["order_items"].columns == tables["order_items"].columns
    again = {(r.dataset, r.outcome): r.rows for r in repair.repair_history(spark, kept, str(tmp_path / "two")).collect()}
    assert all(n == (got[at] if at[1] == "kept" else 0) for at, n in again.items())


def test_generated_rows_stay_near_their_source(spark, small_dir):
    rows = {(r.dataset, r.name): r for r in drift.profile_drift(spark, small_dir, 20_000).collect()}
    assert len(rows) == sum(len(read_table(spark, small_dir, t).columns) for t in drift.DATASETS)
    for r in rows.values():
        assert abs(r.source_null_rate - r.generated_null_rate) < 0.02
        assert (r.value_coverage is None) == (r.type not in ("categorical", "text")) == (r.unknown_values is None)
        assert not r.unknown_values and (r.type != "categorical" or r.value_coverage == 1)
    values = read_table(spark, small_dir, "order_reviews").select("review_creation_date").dropna().distinct().count()
    if rows["order_reviews", "review_creation_date"].type == "text":
        assert rows["order_reviews", "review_creation_date"].value_coverage == min(50, values) / values
    price = read_table(spark, small_dir, "order_items").agg(F.avg("price")).first()[0]
    assert rows["order_items", "price"].source_mean == pytest.approx(price)
