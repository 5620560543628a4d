"""Laws of generation and sampling: exact sizes, determinism whatever the partitioning,
value membership and rates within tolerance."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tabloom.operators import keys, synth
from tabloom.operators.explore import describe_numeric
from tabloom.operators.profile import profile_rows, profile_table
from tabloom.sources.parquet import read_table


def _orders_profile(spark, tables_dir):
    return profile_rows(profile_table(read_table(spark, tables_dir, "shop_orders"), "shop_orders"))


def test_synth_table_same_rows_on_any_partitioning(spark, small_dir):
    profile = _orders_profile(spark, small_dir)
    day = dt.date(2025, 10, 15)
    one = synth.synth_table(spark, profile, 3000, 7, "shop_orders", day=day, keep_row_no=True, partitions=1)
    many = synth.synth_table(spark, profile, 3000, 7, "shop_orders", day=day, keep_row_no=True, partitions=13)
    assert sorted(one.collect()) == sorted(many.collect())
    other = synth.synth_table(spark, profile, 3000, 8, "shop_orders", day=day, keep_row_no=True)
    assert sorted(other.collect()) != sorted(one.collect())


def test_synth_table_laws(spark, mid_dir):
    profile = _orders_profile(spark, mid_dir)
    by_name = {p["name"]: p for p in profile}
    day = dt.date(2025, 10, 15)
    n = 50_000
    out = synth.synth_table(spark, profile, n, 11, "shop_orders", day=day)
    assert out.columns == [p["name"] for p in profile]
    stats = out.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("order_id").alias("ids"),
        F.min(F.to_date("order_purchase_timestamp")).alias("d0"),
        F.max(F.to_date("order_purchase_timestamp")).alias("d1"),
        F.avg(F.col("order_approved_at").isNull().cast("double")).alias("approved_null"),
    ).first()
    assert stats.n == n and stats.ids == n
    assert stats.d0 == day and stats.d1 == day
    assert abs(stats.approved_null - by_name["order_approved_at"]["null_rate"]) < 0.01
    statuses = by_name["order_status"]["unique_values"]
    shares = {r.order_status: r["count"] / n for r in out.groupBy("order_status").count().collect()}
    assert set(shares) <= set(statuses) | {None}
    for s in statuses:
        assert abs(shares.get(s, 0.0) / (1 - by_name["order_status"]["null_rate"]) - 1 / len(statuses)) < 0.01


def test_random_sample_is_exact_distinct_and_stable(spark, small_dir):
    pool = read_table(spark, small_dir, "customers").select("customer_id").distinct()
    size = pool.count()
    n = size // 2
    a = [r.customer_id for r in keys.sample_random(pool, "customer_id", n, 5).collect()]
    b = [r.customer_id for r in keys.sample_random(pool.repartition(7), "customer_id", n, 5).collect()]
    assert len(a) == n == len(set(a)) and sorted(a) == sorted(b)
    whole = [r.customer_id for r in keys.sample_random(pool, "customer_id", size, 5).collect()]
    assert sorted(whole) == sorted(r.customer_id for r in pool.collect())


def test_draws_with_replacement_are_uniform(spark):
    pool = spark.createDataFrame([(f"s{i}",) for i in range(20)], "k string")
    draws = keys.draw_with_replacement(spark, pool, "k", 40_000, seed=9)
    counts = [r["count"] for r in draws.groupBy("k").count().collect()]
    assert len(counts) == 20 and sum(counts) == 40_000
    assert max(abs(c / 40_000 - 0.05) for c in counts) < 0.01
    assert sorted(r.draw for r in draws.select("draw").collect()) == list(range(40_000))


def test_recent_keys_take_latest_with_ties_by_key(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(f"k{i:03d}", base + dt.timedelta(hours=i // 3)) for i in range(60)]
    pool = spark.createDataFrame(rows, "k string, ts timestamp_ntz")
    got = [r.k for r in keys.sample_recent(pool, "k", "ts", 10).orderBy("idx").collect()]
    want = [k for k, _ in sorted(rows, key=lambda r: (-r[1].timestamp(), r[0]))[:10]]
    assert got == want


def test_exact_quartiles_match_numpy_with_a_hot_value(spark):
    rnd = random.Random(4)
    values = [round(rnd.gauss(50, 20), 2) for _ in range(5000)] + [42.0] * 2500
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = describe_numeric(df).first()
    s = sorted(values)
    n = len(s)
    assert r.q25 == s[int(np.floor((n - 1) * 0.25 + 0.5))]
    assert r.q75 == s[int(np.floor((n - 1) * 0.75 + 0.5))]
    assert abs(r.median - float(np.median(values))) < 1e-9


def test_grouped_dense_index_restarts_per_group(spark):
    base = dt.datetime(2025, 3, 1)
    rows = [(g, f"k{i:03d}", base + dt.timedelta(minutes=37 * i)) for g in (0, 1) for i in range(80)]
    df = spark.createDataFrame(rows, "g int, k string, ts timestamp_ntz")
    bucket, order = keys.recent_order("ts", "k")
    got = {(r.g, r.k): r.idx for r in keys.dense_index(df, bucket, order, group=["g"]).collect()}
    for g in (0, 1):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2].timestamp(), r[1]))
        assert [got[(g, r[1])] for r in ranked] == list(range(80))


def test_sketch_distinct_counts_within_bounds(spark, mid_dir):
    from tabloom.plans import exploration

    items = read_table(spark, mid_dir, "order_items")
    approx = {r.name: r.n_unique_approx for r in exploration.approx_distinct_counts(spark, mid_dir).collect()}
    for c in items.columns:
        exact = items.where(F.col(c).isNotNull()).select(c).distinct().count()
        if exact < 100:
            assert approx[c] == exact, c
        else:
            assert abs(approx[c] - exact) <= 0.15 * exact, c


def test_sketch_quartiles_within_one_percent_of_rank(spark, mid_dir):
    from tabloom.plans import profiling

    for r in profiling.approx_quantile_profile(spark, mid_dir).collect():
        values = sorted(
            x[0] for x in read_table(spark, mid_dir, r.dataset).select(F.col(r.name).cast("double")).dropna().collect()
        )
        n = len(values)
        assert r["count"] == n
        for q, got in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            target = q * (n - 1)
            first = next(i for i, v in enumerate(values) if v == got)
            last = max(i for i, v in enumerate(values) if v == got)
            assert first - 0.01 * n <= target <= last + 0.01 * n, (r.name, q)


def test_recency_split_of_heavy_hours_keeps_the_order(spark, monkeypatch):
    base = dt.datetime(2025, 5, 5, 10)
    rows = [(f"k{i:04d}", base + dt.timedelta(seconds=(i * 7) % 3600)) for i in range(300)]
    rows += [(f"z{i:03d}", base - dt.timedelta(hours=1 + i % 5)) for i in range(50)]
    pool = spark.createDataFrame(rows, "k string, ts timestamp_ntz")
    monkeypatch.setattr(keys, "HEAVY_BUCKET_ROWS", 100)
    assert keys.heavy_hours(pool, "ts")
    got = [r.k for r in keys.sample_recent(pool, "k", "ts", 320).orderBy("idx").collect()]
    want = [k for k, _ in sorted(rows, key=lambda r: (-r[1].timestamp(), r[0]))[:320]]
    assert got == want


def test_region_enrichment_matches_a_brute_force_lookup(spark, small_dir):
    from tabloom.plans import parents

    regions = read_table(spark, small_dir, "postal_regions").collect()
    by_key = {}
    for r in regions:
        by_key.setdefault((r.prefix_digits, r.prefix), []).append(r)

    def expected_region(p, specific_first):
        order = [(2, p // 1000), (1, p // 10000)] if specific_first else [(1, p // 10000), (2, p // 1000)]
        for key in order + [(1, 1)]:
            if key in by_key:
                return by_key[key]

    for specific, job in ((False, parents.enrich_region), (True, parents.enrich_region_specific_first)):
        rows = job(spark, small_dir).collect()
        customers = read_table(spark, small_dir, "customers").count()
        assert 0 < len(rows) <= customers
        for r in rows:
            cities = expected_region(r.zip_prefix, specific)
            assert r.state == cities[0].state
            match = [c for c in cities if c.city == r.city]
            assert match and abs(r.lat - match[0].lat) <= 0.1 + 1e-9 and abs(r.lng - match[0].lng) <= 0.1 + 1e-9


def test_quartiles_from_sketched_brackets(spark, monkeypatch):
    from tabloom.operators import quantiles

    monkeypatch.setattr(quantiles, "DIRECT_RANK_MAX", 50)
    rnd = random.Random(8)
    values = [round(rnd.expovariate(0.1), 3) for _ in range(20000)] + [3.0] * 7000
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = describe_numeric(df).first()
    s = sorted(values)
    n = len(s)
    assert r.q25 == s[int(np.floor((n - 1) * 0.25 + 0.5))]
    assert r.q75 == s[int(np.floor((n - 1) * 0.75 + 0.5))]
    assert abs(r.median - float(np.median(values))) < 1e-9


def test_recency_split_of_one_shared_timestamp_keeps_the_order(spark, monkeypatch):
    stamp = dt.datetime(2025, 5, 5, 0, 0, 0)
    rows = [(f"{i:04x}", stamp) for i in range(400)]
    rows += [(f"late{i}", stamp + dt.timedelta(seconds=1 + i)) for i in range(20)]
    rows += [(f"early{i}", stamp - dt.timedelta(minutes=1 + i)) for i in range(20)]
    pool = spark.createDataFrame(rows, "k string, ts timestamp_ntz")
    monkeypatch.setattr(keys, "HEAVY_BUCKET_ROWS", 100)
    hours, seconds, bounds = keys.recency_split(pool, "ts", "k")
    assert hours and seconds and len(bounds) > 50, "keys of one time and prefix are split by ranges of their own"
    got = [r.k for r in keys.sample_recent(pool, "k", "ts", 430).orderBy("idx").collect()]
    want = [k for k, _ in sorted(rows, key=lambda r: (-r[1].timestamp(), r[0]))[:430]]
    assert got == want
