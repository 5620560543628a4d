"""Sources, sinks, the run ledger and the streaming jobs on small inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabloom.plans import generate as gen
from tabloom.plans.catalog import MARKETPLACE
from tabloom.plans.ledger import LEDGER_SCHEMA, next_batch_dates, read_ledger, record_reset, record_run
from tabloom.sources import csv as csv_io
from tabloom.sources import parquet as pq
from tabloom.sources.parquet import read_table
from tabloom.streaming import batches as streaming


def test_glob_with_no_match_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        pq.scan_parquet(spark, f"{scratch}/nothing_*.parquet")


def test_rewriting_a_day_replaces_only_that_day(spark, scratch):
    df = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 1)), (3, dt.date(2025, 1, 2))], "v int, batch_date date")
    pq.write_daily_batch(df, scratch)
    pq.write_daily_batch(df.where(F.col("v") == 1), scratch)
    counts = {r.batch_date: r.rows for r in pq.batch_row_counts(spark.read.parquet(scratch)).collect()}
    assert counts == {dt.date(2025, 1, 1): 1, dt.date(2025, 1, 2): 1}


def test_compaction_keeps_rows_and_days(spark, scratch, small_dir):
    items = read_table(spark, small_dir, "order_items")
    items.repartition(5).write.partitionBy("batch_date").parquet(f"{scratch}/small")
    out = pq.compact_batches(spark, f"{scratch}/small", f"{scratch}/big")
    assert sorted(out.select(*items.columns).collect()) == sorted(items.collect())


def test_inventory_lists_empty_files_and_a_total(spark, scratch):
    spark.createDataFrame([(1,), (2,)], "a int").write.parquet(f"{scratch}/t")
    spark.createDataFrame([], "a int").coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    rows = pq.file_inventory(spark, {"t": f"{scratch}/t"}).collect()
    total = [r for r in rows if r.file_path is None][0]
    files = [r for r in rows if r.file_path is not None]
    assert total.rows == 2 and total.columns is None
    assert 0 in {r.rows for r in files} and sum(r.rows for r in files) == 2


def test_bad_csv_is_reported_and_the_rest_convert(spark, scratch):
    import os

    os.makedirs(f"{scratch}/in/sub")
    with open(f"{scratch}/in/good.csv", "w") as f:
        f.write('a,b\n1,"x, y"\n2,z\n')
    # Made up for the test: a row with too many fields and a quote that never closes.
    with open(f"{scratch}/in/bad.csv", "w") as f:
        f.write('a,b\n1,2\n3,4,5\n6,"open\n')
    with open(f"{scratch}/in/sub/ignored.csv", "w") as f:
        f.write("a\n1\n")
    out = {r.table: r for r in csv_io.ingest_directory(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert set(out) == {"good", "bad"}
    assert out["good"].status == "ok" and out["good"].rows == 2 and out["good"].columns == 2
    assert out["bad"].status == "failed" and out["bad"].rows is None
    assert not os.path.exists(f"{scratch}/out/bad.parquet")


def test_ledger_reset_and_repeats(spark, scratch):
    path = f"{scratch}/ledger"
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(path)
    at = dt.datetime(2026, 1, 1, 3)
    record_run(spark, path, "shop_orders", dt.date(2025, 12, 1), at, 10, "p")
    record_run(spark, path, "shop_orders", dt.date(2025, 12, 1), at, 10, "p")
    hist = spark.createDataFrame([("shop_orders", dt.date(2025, 10, 1))], "dataset string, history_max_date date")
    spec = [MARKETPLACE["shop_orders"]]
    assert next_batch_dates(spark, read_ledger(spark, path), hist, spec).first().next_date == dt.date(2025, 12, 2)
    record_reset(spark, path, "shop_orders", at + dt.timedelta(hours=1))
    assert next_batch_dates(spark, read_ledger(spark, path), hist, spec).first().next_date == dt.date(2025, 10, 2)


def test_backfill_resumes_without_gaps_or_repeats(spark, scratch, small_dir):
    tables = {t: read_table(spark, small_dir, t) for t in ("customers", "products", "sellers", "shop_orders", "order_items", "order_payments", "order_reviews")}
    start, at = dt.date(2025, 10, 15), dt.datetime(2026, 1, 1, 3)

    def zone(name):
        z = gen.Zone(f"{scratch}/{name}/out", f"{scratch}/{name}/ledger")
        spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(z.ledger_path)
        return z

    whole = zone("whole")
    full = sorted(gen.synth_backfill(spark, tables, whole, start, 4, 20, at, 3).collect())
    resumed = zone("resumed")
    gen.synth_backfill(spark, tables, resumed, start, 2, 20, at, 3)
    tables["shop_orders"].limit(5).drop("batch_date").write.parquet(resumed.batch_path("shop_orders", dt.date(2025, 10, 17)))
    again = sorted(gen.synth_backfill(spark, tables, resumed, start, 4, 20, at, 3).collect())
    assert again == full
    a = spark.read.parquet(whole.dataset_root("order_items")).orderBy("order_id", "order_item_id").collect()
    b = spark.read.parquet(resumed.dataset_root("order_items")).orderBy("order_id", "order_item_id").collect()
    assert a == b
    runs = read_ledger(spark, resumed.ledger_path).where("dataset = 'shop_orders'").groupBy("synthetic_date").count()
    assert {r["count"] for r in runs.collect()} == {1}
    integrity = gen.backfill_integrity(spark, whole, start, start + dt.timedelta(days=3)).collect()
    assert all(r.orphan_keys == 0 and r.future_refs == 0 for r in integrity)


def test_stream_ingest_survives_a_restart(spark, scratch, small_dir):
    orders = read_table(spark, small_dir, "shop_orders")
    days = sorted(r.batch_date for r in orders.select("batch_date").distinct().collect())
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    half = len(days) // 2
    orders.where(F.col("batch_date").isin(days[:half])).write.mode("append").parquet(landing)
    streaming.start_ingest(spark, landing, table, ckpt).awaitTermination()
    orders.where(F.col("batch_date").isin(days[half:])).write.mode("append").parquet(landing)
    streaming.start_ingest(spark, landing, table, ckpt).awaitTermination()
    got = spark.read.schema(streaming.ORDERS_SCHEMA).parquet(table)
    assert sorted(got.collect()) == sorted(orders.collect())


def test_zone_tables_finds_every_table(spark, scratch):
    for name in ("a", "b"):
        spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/zone/{name}")
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/zone/c.parquet")
    found = pq.zone_tables(spark, f"{scratch}/zone")
    assert sorted(found) == ["a", "b", "c"]
    total = [r for r in pq.file_inventory(spark, found).collect() if r.file_path is None][0]
    assert total.rows == 3
