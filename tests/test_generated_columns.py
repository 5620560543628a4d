"""Generated columns, foreign keys, places and file sizes by the rules they follow."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.operators import keys, synth
from tabloom.operators.profile import CLASSIFY_ONLY, profile_rows, profile_table
from tabloom.plans import parents
from tabloom.sources import csv
from tabloom.sources.parquet import read_table

N = 20_000


@pytest.fixture(scope="module")
def source(spark):
    """Made up for the test: notes of 120 kinds, a time of day that stays, and a flag that is null for a quarter."""
    start = dt.datetime(2024, 3, 1, 7, 45)
    rows = [(f"note {i % 150:03d}" if i % 5 else None, start + dt.timedelta(days=i % 11), None if i % 4 == 0 else i % 4 == 1) for i in range(3000)]
    return spark.createDataFrame(rows, "note string, seen timestamp_ntz, flag boolean")


@pytest.fixture(scope="module")
def generated(spark, source):
    return synth.synth_table(spark, profile_rows(profile_table(source, "notes")), N, 5, "notes").persist()


def share(df, condition):
    return df.where(condition).count() / df.count()


def test_text_comes_from_the_fifty_samples(source, generated):
    values = {r.note: r["count"] for r in generated.groupBy("note").count().collect()}
    assert values.pop(None) / N == pytest.approx(0.2, abs=0.01)
    assert sorted(values) == sorted(r.note for r in source.select("note").dropna().distinct().orderBy("note").limit(50).collect())
    assert all(abs(n - 0.8 * N / 50) < 0.25 * 0.8 * N / 50 for n in values.values())


def test_times_without_a_day_span_the_range_at_one_time_of_day(generated):
    days = {r.seen for r in generated.select("seen").distinct().collect()}
    assert days == {dt.datetime(2024, 3, 1, 7, 45) + dt.timedelta(days=i) for i in range(11)}


def test_flags_keep_their_share_among_known_ones(generated):
    assert share(generated, "flag is null") == pytest.approx(0.25, abs=0.01)
    assert share(generated.where("flag is not null"), "flag") == pytest.approx(1 / 3, abs=0.015)


def test_foreign_keys_follow_their_strategy(spark):
    at = dt.datetime(2025, 1, 1)
    pool = spark.createDataFrame([(f"p{i:03d}", at + dt.timedelta(hours=i)) for i in range(200)], "id string, at timestamp_ntz")
    deps = [keys.Dependency("late", "id", "recent", "at"), keys.Dependency("any", "id", "random"), keys.Dependency("few", "id", "random")]
    pools = {"late": pool, "any": pool.select("id"), "few": pool.select("id").limit(7)}
    fill = lambda parts: keys.assign_foreign_keys(spark, spark.range(0, 150, 1, parts).withColumnRenamed("id", "n"), "n", pools, deps, 9)
    rows = sorted(fill(3).collect())
    assert [r.n for r in rows] == list(range(150)) and rows == sorted(fill(1).collect())
    assert [r.late for r in rows] == [f"p{i:03d}" for i in range(199, 49, -1)]
    assert len({r.any for r in rows}) == 150 and len({r.few for r in rows}) == 7
    with pytest.raises(keys.EmptyPoolError):
        keys.assign_foreign_keys(spark, spark.range(3), "id", {"any": pool.limit(0)}, deps[1:2], 1)


def test_positions_are_a_bijection(spark):
    for size in (1, 2, 60, 97, 1000):
        got = spark.range(size).select(keys.shuffled_position(F.col("id"), size, 3).alias("p")).distinct()
        assert got.count() == size and got.agg(F.min("p"), F.max("p")).first() == (0, size - 1)


def test_ids_by_name_are_never_counted(spark):
    table = spark.createDataFrame([("a" * 32, "x"), ("b" * 32, "y")], "order_id string, paid string")
    asked = []
    original, table_type = type(table).groupBy, type(table)
    try:
        table_type.groupBy = lambda self, *a: asked.append(a) or original(self, *a)
        types = {r.name: r.type for r in profile_table(table, "t", CLASSIFY_ONLY).collect()}
    finally:
        table_type.groupBy = original
    assert types == {"order_id": "id", "paid": "id"} and not any(asked)


def test_places_without_customer_codes(spark, small_dir):
    regions = read_table(spark, small_dir, "postal_regions")
    customers = spark.createDataFrame([(None,), (None,)], "customer_zip_code_prefix long")
    places = spark.createDataFrame([(91234, 1.0), (20345, 2.0)], "geolocation_zip_code_prefix long, lat double")
    rows = parents.geolocation_rows(spark, customers, regions, 30, 2, known=places).collect()
    assert len(rows) == 30 and {r.geolocation_zip_code_prefix for r in rows} == {91234, 20345}
    with pytest.raises(ValueError):
        parents.geolocation_rows(spark, customers, regions, 3, 2)


def test_sizes_of_converted_files(spark, tmp_path):
    landing, out = tmp_path / "in", tmp_path / "out"
    landing.mkdir()
    (landing / "t.csv").write_text("a,b\n" + "1,same text\n" * 5000)
    (landing / "empty.csv").write_text("")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    done = csv.ingest_directory(spark, str(landing), str(out), {"t": schema}, ["t"]).where("table = 't'").first()
    assert (done.status, done.rows) == ("ok", 5000)
    written = sum(f.stat().st_size for f in (out / "t.parquet").glob("*.parquet"))
    os.makedirs(out / "none")
    rows = csv.size_reduction(spark, {"t": (str(landing / "t.csv"), str(out / "t.parquet")), "e": (str(landing / "empty.csv"), str(out / "t.parquet"))})
    rows = {r.table: r for r in rows.collect()}
    size = (landing / "t.csv").stat().st_size
    assert (rows["t"].csv_bytes, rows["t"].parquet_bytes) == (size, written)
    assert rows["t"].reduction_pct == pytest.approx(100 * (size - written) / size) and rows["e"].reduction_pct == 0
