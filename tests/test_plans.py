"""Plan shapes that matter at scale."""

import datetime as dt

from pyspark.sql import functions as F

from tabloom.operators import synth
from tabloom.operators.profile import profile_rows, profile_table
from tabloom.plans import parents, profiling
from tabloom.sources.parquet import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_generation_has_no_shuffle_and_no_python(spark, small_dir):
    profile = profile_rows(profile_table(read_table(spark, small_dir, "shop_orders"), "shop_orders"))
    out = synth.synth_table(spark, profile, 1000, 1, "shop_orders", day=dt.date(2025, 1, 1))
    plan = plan_of(out)
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_region_lookup_is_broadcast(spark, small_dir):
    plan = plan_of(parents.enrich_region(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    orders = read_table(spark, small_dir, "shop_orders")
    df = orders.where(F.col("order_status") == "approved").select("order_id")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,approved)]" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan


def test_profiling_stays_on_the_jvm(spark, small_dir):
    plan = plan_of(profiling.profile_numeric(spark, small_dir))
    assert "Python" not in plan
