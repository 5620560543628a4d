"""Checks over generated zones, and backfills over days that other runs wrote."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabloom.plans import checks, exploration, generate, profiling
from tabloom.plans.ledger import LEDGER_SCHEMA
from tabloom.sources.parquet import read_table

START, AT = dt.date(2025, 10, 15), dt.datetime(2026, 1, 5, 8)


@pytest.fixture(scope="module")
def history(spark, small_dir):
    names = ["customers", "products", "sellers", "geolocation", "shop_orders", "order_items", "order_payments", "order_reviews"]
    return {t: read_table(spark, small_dir, t) for t in names}


@pytest.fixture(scope="module")
def zone(spark, history, tmp_path_factory):
    """Three days, of which another run had written the second day's orders, fewer and with another seed."""
    root = tmp_path_factory.mktemp("zone")
    zone = generate.Zone(str(root / "out"), str(root / "ledger"))
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(zone.ledger_path)
    day = START + dt.timedelta(days=1)
    spec = generate.MARKETPLACE["shop_orders"]
    path = generate.write_batch(generate.generate_day(spark, spec, history, 7, day, 99), zone, spec, day)
    generate.record_run(spark, zone.ledger_path, spec.name, day, AT, 7, path)
    generate.synth_backfill(spark, history, zone, START, 3, 20, AT, 1)
    return zone


def test_children_refer_to_orders_as_written(spark, zone):
    rows = generate.backfill_integrity(spark, zone, START, START + dt.timedelta(days=2)).collect()
    assert len(rows) == 12
    assert all(r.orphan_keys == 0 and r.future_refs == 0 for r in rows)
    assert sorted(r.rows for r in rows if r.dataset == "shop_orders") == [7, 20, 20]
    assert {r.rows for r in rows if r.dataset == "order_items"} == {40}


def test_zone_report_finds_planted_faults(spark, zone, history):
    def failed():
        report = checks.zone_report(spark, zone, history).where("check in ('temporal', 'referential', 'unique')")
        generated = ["shop_orders", "order_payments.order_id->shop_orders", *(str(START + dt.timedelta(days=i)) for i in range(3))]
        return {(r.check, r.subject): r.value for r in report.collect() if r.subject in generated and not r.passed}

    assert failed() == {}
    orders = spark.read.parquet(zone.batch_path("shop_orders", START))
    orders.limit(2).write.mode("append").parquet(zone.batch_path("shop_orders", START))
    early = orders.limit(1).withColumn("order_id", F.lit("new"))
    early.write.mode("append").parquet(zone.batch_path("shop_orders", START + dt.timedelta(days=2)))
    payments = spark.read.parquet(zone.batch_path("order_payments", START))
    payments.limit(3).withColumn("order_id", F.lit("unknown")).write.mode("append").parquet(zone.batch_path("order_payments", START))
    assert failed() == {
        ("unique", "shop_orders"): 2,
        ("referential", "order_payments.order_id->shop_orders"): 1,
        ("temporal", str(START + dt.timedelta(days=2))): 2,
    }


def test_reports_cover_columns_without_values(spark, small_dir, tmp_path):
    for name in ("order_items", "order_payments"):
        table = read_table(spark, small_dir, name)
        empty = {c: F.lit(None).cast(table.schema[c].dataType) for c in ("price", "payment_value") if c in table.columns}
        table.withColumns(empty).write.parquet(str(tmp_path / f"{name}.parquet"))
    quartiles = {r.name: r for r in profiling.approx_quantile_profile(spark, str(tmp_path)).collect()}
    assert (quartiles["price"]["count"], quartiles["price"].median) == (0, None)
    assert quartiles["freight_value"]["count"] > 0
    report = {r.name: r for r in exploration.eda_report(spark, str(tmp_path)).collect()}
    assert set(report["price"].preview) == {"null"} and len(report["order_id"].preview) == exploration.PREVIEW_ROWS
