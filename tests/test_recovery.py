"""Runs that stop, fail or meet late and broken files."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.operators import keys
from tabloom.operators.explore import describe_numeric
from tabloom.plans import generate
from tabloom.plans.ledger import LEDGER_SCHEMA
from tabloom.sources import csv, parquet
from tabloom.sources.files import remove_own_output
from tabloom.sources.parquet import read_table
from tabloom.streaming import batches


def test_old_and_repeated_landings_are_read_once(spark, tmp_path):
    landing = tmp_path / "landing"
    week = 8 * 86_400

    def land(name, ids, age):
        spark.createDataFrame([(i,) for i in ids], "id long").coalesce(1).write.parquet(str(tmp_path / name))
        part = next((tmp_path / name).glob("*.parquet"))
        landing.mkdir(exist_ok=True)
        target = landing / f"{name}.parquet"
        target.write_bytes(part.read_bytes())
        os.utime(target, (time.time() - age,) * 2)

    def ingest():
        schema = spark.range(0).schema
        batches.start_ingest(spark, str(landing), str(tmp_path / "table"), str(tmp_path / "state"), schema).awaitTermination()
        return spark.read.parquet(str(tmp_path / "table")).count()

    land("new", range(10), 0)
    assert ingest() == 10
    land("late", range(10, 17), week)
    assert ingest() == 17


def test_temporal_check_spreads_its_state_over_tasks(spark, tmp_path):
    schema = T.StructType([T.StructField("at", T.TimestampNTZType()), T.StructField("batch_date", T.DateType())])
    day = dt.datetime(2025, 3, 1, 12)
    spark.createDataFrame([(day, day.date())], schema).coalesce(1).write.parquet(str(tmp_path / "landing"))
    query = batches.start_temporal_check(spark, str(tmp_path / "landing"), str(tmp_path / "days"), str(tmp_path / "state"), schema, "at")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.read.parquet(str(tmp_path / "days")).first().passed


def test_numeric_keys_of_one_time_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(keys, "HEAVY_BUCKET_ROWS", 100)
    monkeypatch.setattr(keys, "KEY_RANGES", 7)
    for when in ("2024-05-01 10:00:00", None):
        pool = spark.range(1, 2001).select("id", F.lit(when).cast("timestamp_ntz").alias("at"))
        got = [r.id for r in keys.sample_recent(pool, "id", "at", 50).orderBy("idx").collect()]
        assert got == list(range(1, 51))


def test_bad_file_leaves_the_last_good_table(spark, tmp_path):
    landing, target = tmp_path / "in", tmp_path / "out"
    landing.mkdir()
    (landing / "t.csv").write_text("a,b\n1,2\n3,4\n")
    assert csv.ingest_directory(spark, str(landing), str(target)).first().status == "ok"
    (landing / "t.csv").write_text("a,b\n1,2\n3,4,5\n")
    assert csv.ingest_directory(spark, str(landing), str(target)).first().status == "failed"
    assert spark.read.parquet(str(target / "t.parquet")).count() == 2
    assert sorted(os.listdir(target)) == ["t.parquet"]


def test_inventory_of_odd_folders(spark, tmp_path):
    table = str(tmp_path / "a b")
    rows = spark.range(5).withColumn("batch_date", F.lit(dt.date(2024, 1, 1)))
    rows.coalesce(1).write.partitionBy("batch_date").parquet(table)
    file = parquet.file_inventory(spark, {"t": table}).where("file_path is not null").first()
    assert (file.rows, file.columns) == (5, 1)


def test_batches_keep_columns_that_only_some_have(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "x"))
    spark.range(3).withColumn("more", F.lit(1)).write.parquet(str(tmp_path / "y"))
    got = parquet.read_batches(spark, [str(tmp_path / "x"), str(tmp_path / "y")])
    assert set(got.columns) == {"id", "more"} and got.count() == 5


def test_spread_of_a_column_without_values(spark):
    assert describe_numeric(spark.sql("select cast(null as double) as x")).first()["std"] == 0.0


def test_rerun_after_a_stop_doubles_nothing(spark, small_dir, tmp_path):
    names = ["customers", "products", "sellers", "shop_orders", "order_items", "order_payments", "order_reviews"]
    history = {t: read_table(spark, small_dir, t) for t in names}
    zone = generate.Zone(str(tmp_path / "zone"), str(tmp_path / "ledger"))
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(zone.ledger_path)
    today, at = dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, 8)
    rows = {"shop_orders": 50, "order_items": 80, "order_payments": 60, "order_reviews": 40}
    run = lambda: generate.synth_related_tables(spark, history, zone, today, at, rows).collect()
    count = lambda: {t: generate.read_generated(spark, zone, t).count() for t in rows}
    assert {r.status for r in run()} == {"success"}
    before = count()
    # the run stops before it records the payments
    kept = spark.read.parquet(zone.ledger_path).where("dataset <> 'order_payments'").collect()
    schema = spark.read.parquet(zone.ledger_path).schema
    remove_own_output(spark, zone.ledger_path)
    spark.createDataFrame(kept, schema).write.parquet(zone.ledger_path)
    assert {r.dataset for r in run() if r.status == "success"} == {"order_payments"}
    assert count() == before
