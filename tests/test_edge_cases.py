"""Boundary cases of the operators on small hand-built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.functions.postal import normalize_postal
from tabloom.operators import explore, geo, keys, synth, validate
from tabloom.operators.profile import classify_table, profile_rows, profile_table
from tabloom.plans.catalog import MARKETPLACE
from tabloom.plans.ledger import LEDGER_SCHEMA, dataset_status
from tabloom.sources.csv import scan_csv


def test_csv_keeps_quoted_commas_quotes_and_newlines(spark, scratch):
    path = f"{scratch}/quoted.csv"
    with open(path, "w", newline="") as f:
        f.write('id,text\n1,"a, b ""quoted""\r\nsecond line"\n2,plain\n')
    rows = scan_csv(spark, path).orderBy("id").collect()
    assert [r.text for r in rows] == ['a, b "quoted"\r\nsecond line', "plain"]


@pytest.mark.parametrize(
    "raw,expected",
    [(1000, 1000), (99999, 99999), (999, None), (100000, None), (12345678, 12345), (1234567, None), (-5, None), (None, None)],
)
def test_normalize_postal_numbers(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "z bigint")
    assert df.select(normalize_postal(F.col("z"))).first()[0] == expected


@pytest.mark.parametrize("raw,expected", [("20040-020", 20040), ("01310-100", None), ("abc", None), (None, None), ("1 000", 1000)])
def test_normalize_postal_text(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "z string")
    assert df.select(normalize_postal(F.col("z"), T.StringType())).first()[0] == expected


def test_empty_table_profiles_as_unknown(spark):
    df = spark.createDataFrame([], "a string, b double")
    nulls = {r.name: r.null_rate for r in explore.null_profile(df).collect()}
    assert nulls == {"a": 1.0, "b": 1.0}
    assert {r.type for r in classify_table(df, "empty").collect()} == {"unknown"}


def test_quartiles_and_single_row_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    r = explore.describe_numeric(df).first()
    assert (r.q25, r.median, r.q75) == (2.0, 2.5, 3.0)
    one = explore.describe_numeric(spark.createDataFrame([(7.0,)], "x double")).first()
    assert one.std == 0.0 and one.median == 7.0


@pytest.mark.parametrize("rows,distinct,expected", [(100, 95, "categorical"), (100, 96, "id"), (1000, 99, "categorical"), (1000, 100, "text")])
def test_string_classification_thresholds(spark, rows, distinct, expected):
    df = spark.createDataFrame([(f"v{i % distinct}",) for i in range(rows)], "label string")
    assert classify_table(df, "t").first().type == expected


@pytest.mark.parametrize("length,pattern", [(32, "hash32"), (36, "uuid"), (64, "hash64"), (18, "custom")])
def test_id_pattern_from_length(spark, length, pattern):
    df = spark.createDataFrame([("a" * length + str(i),) for i in range(3)], "order_id string").select(
        F.substring("order_id", 1, length).alias("order_id")
    )
    prof = profile_rows(profile_table(df.union(df), "t"))[0]
    assert prof["type"] == "id" and prof["id_pattern"] == pattern


def test_true_rate_counts_nulls(spark):
    df = spark.createDataFrame([(True,), (False,), (None,), (True,)], "flag boolean")
    prof = profile_rows(profile_table(df, "t"))[0]
    assert prof["true_rate"] == 0.5 and prof["true_count"] == 2


def test_key_pool_prefers_generated_keys(spark):
    gen = spark.createDataFrame([("g1",), (None,)], "k string")
    hist = spark.createDataFrame([("h1",), ("h2",)], "k string")
    empty = spark.createDataFrame([], "k string")
    assert {r.k for r in keys.key_pool(gen, hist, "k").collect()} == {"g1"}
    assert {r.k for r in keys.key_pool(empty, hist, "k").collect()} == {"h1", "h2"}
    with pytest.raises(keys.EmptyPoolError):
        keys.key_pool(empty, empty, "k")


def test_pool_of_five(spark):
    pool = spark.createDataFrame([(f"k{i}",) for i in range(5)], "k string")
    five = [r.k for r in keys.sample_random(pool, "k", 5, seed=3).collect()]
    assert sorted(five) == [f"k{i}" for i in range(5)]
    six = [r.k for r in keys.draw_with_replacement(spark, pool, "k", 6, seed=3).collect()]
    assert len(six) == 6 and len(set(six)) < 6 and set(six) <= {f"k{i}" for i in range(5)}


def _regions(spark):
    # Made up for the test: one-digit regions 1, 4 and 8, two-digit regions 49 and 88.
    rows = [(1, 1, "SP", "sao", -23.5, -46.6), (1, 4, "BA", "sal", -13.0, -38.5), (1, 8, "PR", "cur", -25.4, -49.3),
            (2, 49, "SE", "ara", -10.9, -37.1), (2, 88, "SC", "flo", -27.6, -48.5)]
    return spark.createDataFrame(rows, "prefix_digits int, prefix int, state string, city string, lat double, lng double")


@pytest.mark.parametrize("specific,expected", [(False, ["SP", "BA", "PR"]), (True, ["SP", "SE", "SC"])])
def test_region_order(spark, specific, expected):
    df = spark.createDataFrame([(0, 1310), (1, 49000), (2, 88000)], "i int, p bigint")
    out = geo.enrich_region(df, F.col("p"), _regions(spark), seed=1, most_specific_first=specific).orderBy("i").collect()
    assert [r.state for r in out] == expected
    for r in out:
        assert r.lat is not None and abs(r.lat - round(r.lat, 6)) < 1e-12


def test_constant_column_generates_the_constant(spark):
    df = spark.createDataFrame([(5.0,)] * 10, "x double")
    profile = profile_rows(profile_table(df, "t"))
    out = synth.synth_table(spark, profile, 100, seed=1, dataset="t").collect()
    assert {r.x for r in out} == {5.0}


def test_daily_guard(spark):
    spec = MARKETPLACE["customers"]
    today = dt.date(2026, 1, 10)

    def status(rows):
        ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
        hist = spark.createDataFrame([], "dataset string, history_max_date date")
        return dataset_status(spark, ledger, hist, [spec], today).first().can_generate_today

    def run(day):
        return ("customers", "run", None, day, dt.datetime.combine(day, dt.time(3)), 10, "p")

    assert status([run(today)]) is False
    assert status([run(today - dt.timedelta(days=1))]) is True
    assert status([]) is True


def test_one_missing_key_on_three_rows(spark):
    child = spark.createDataFrame([("a",), ("x",), ("x",), ("x",)], "fk string")
    parent = spark.createDataFrame([("a",)], "pk string")
    r = validate.check_referential(child, "fk", parent, "pk", "c", "p").first()
    assert r.orphan_keys == 1 and r.passed is False


@pytest.mark.parametrize("common,rating", [(9, "partial"), (5, "poor"), (10, "excellent")])
def test_coverage_boundaries(spark, common, rating):
    right = spark.createDataFrame([(i,) for i in range(10)], "k int")
    left = spark.createDataFrame([(i,) for i in range(common)] + [(100 + i,) for i in range(3)], "k int")
    if common == 10:
        right = right.union(spark.createDataFrame([], "k int"))
        left = spark.createDataFrame([(i,) for i in range(10)], "k int")
    r = validate.check_coverage(left, "k", right, "k").first()
    expected = "excellent" if common == 10 else rating
    assert r.rating == expected


def test_duplicates_count_nulls_as_one_key(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string")
    assert validate.check_unique(df, ["k"], "t").first().duplicates == 2


def test_profile_has_the_documented_schema(spark):
    from tabloom.operators.profile import PROFILE_SCHEMA

    df = spark.createDataFrame([(1, "a", True, dt.datetime(2025, 1, 1))], "n int, s string, b boolean, t timestamp_ntz")
    prof = profile_table(df, "t")
    assert [(f.name, f.dataType) for f in prof.schema.fields] == [(f.name, f.dataType) for f in PROFILE_SCHEMA.fields]
