"""Exact order statistics without gathering a column into one task.

``percentile`` keeps every distinct value of a group in one buffer, and a window over a
whole column runs in a single task.  Instead, a mergeable quantile sketch brackets each
wanted rank between two values, and only the values in the bracket are counted and ranked.
Equal values are combined map-side, so a hot value costs nothing; only bounded figures
reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Cuts of the sketch that brackets ranks.
CUTS = 256
# Columns (or brackets) with at most this many distinct values are ranked in one task.
DIRECT_RANK_MAX = 200_000


def long_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(name, value double) rows for the non-null values of numeric columns."""
    if not columns:
        raise ValueError("no numeric columns")
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).filter(F.col("value").isNotNull())


def value_counts(long_df: DataFrame) -> DataFrame:
    return long_df.groupBy("name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def values_at_ranks(long_df: DataFrame, targets: dict[str, list[int]]) -> dict[tuple[str, int], float]:
    """Exact value at each wanted 0-based rank of (name, value) rows: {(name, rank): value}.

    A quantile sketch brackets every rank between two values. Rows in a bracket are sketched
    again until it holds at most ``DIRECT_RANK_MAX`` distinct values, or one, or stops
    shrinking; only those are counted and ranked, each bracket in its own task.
    """
    spark, grid = long_df.sparkSession, [i / CUTS for i in range(CUTS + 1)]
    wanted = [(name, k, float("-inf"), float("nan")) for name, ranks in targets.items() for k in ranks]  # NaN is above all values
    narrow = []
    while wanted:
        stats = _in_brackets(spark, long_df, wanted).groupBy("name", "k", "lo", "hi").agg(
            F.count_if(F.col("inside").isNull()).alias("below"),
            F.count("inside").alias("n"),
            F.approx_count_distinct("inside", 0.05).alias("distinct"),
            F.percentile_approx("inside", grid, 20 * CUTS).alias("cuts"),
        )
        wanted = []
        for r in stats.collect():
            # one cut more on each side covers the sketch's error
            at = (r.k - r.below) / r.n * CUTS
            lo, hi = r.cuts[max(0, math.floor(at) - 1)], r.cuts[min(CUTS, math.ceil(at) + 1)]
            if r.distinct <= DIRECT_RANK_MAX or (lo, hi) == (r.cuts[0], r.cuts[-1]):
                narrow.append((r.name, r.k, r.lo, r.hi, r.below))
            else:
                wanted.append((r.name, r.k, lo, hi))
    below = {(name, k): before for name, k, _, _, before in narrow}
    counts = _in_brackets(spark, long_df, [r[:4] for r in narrow]).where("inside is not null").groupBy("name", "k", "value").agg(F.count(F.lit(1)).alias("cnt"))
    starts = spark.createDataFrame([(name, k, before) for (name, k), before in below.items()], "name string, k long, below long")
    upto = F.sum("cnt").over(Window.partitionBy("name", "k").orderBy("value")) + F.col("below")
    ranked = counts.join(F.broadcast(starts), ["name", "k"]).withColumn("upto", upto)
    return {(r.name, r.k): r.value for r in ranked.where("k < upto and k >= upto - cnt").collect()}


def _in_brackets(spark, long_df: DataFrame, brackets: list[tuple]) -> DataFrame:
    """The rows of each bracketed column up to the bracket's end; ``inside`` is null for those below it. A few brackets for each column."""
    table = F.broadcast(spark.createDataFrame(brackets, "name string, k long, lo double, hi double"))
    return long_df.join(table, "name").where("value <= hi").withColumn("inside", F.when(F.col("value") >= F.col("lo"), F.col("value")))


def _ranks_directly(vc: DataFrame, targets: dict[str, list[int]]) -> dict[tuple[str, int], float]:
    """Rank every distinct value of each column in one task per column; only used when a
    sketch has shown each column has few distinct values (``DIRECT_RANK_MAX``)."""
    wanted = F.create_map(*[x for name, ranks in targets.items() for x in (F.lit(name), F.array(*[F.lit(k) for k in ranks]))])
    within = Window.partitionBy("name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = vc.withColumn("hi", F.sum("cnt").over(within)).withColumn("lo", F.col("hi") - F.col("cnt"))
    hits = F.filter(F.element_at(wanted, F.col("name")), lambda k: (k >= F.col("lo")) & (k < F.col("hi")))
    found = {}
    for r in ranked.select("name", "value", hits.alias("ks")).where(F.size("ks") > 0).collect():
        for k in r["ks"]:
            found[(r["name"], k)] = r["value"]
    return found


def exact_quartiles(long_df: DataFrame) -> DataFrame:
    """(name, count, q25, median, q75) over non-null values, repeats counted.

    Quartiles take the sorted value at 0-based position floor((n-1)q + 0.5); the median
    is the middle value or the mean of the two middle ones (1,2,3,4 gives 2, 2.5, 3).
    A first pass counts values and sketches distinct counts.  When every column has at
    most ``DIRECT_RANK_MAX`` distinct values, one ranking pass over the value counts
    suffices (a task per column, bounded by that limit); otherwise sketches bracket the
    wanted ranks first.  Only bounded figures reach the driver.
    """
    spark = long_df.sparkSession
    sizes = long_df.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("value", 0.05).alias("distinct")
    ).collect()
    counts = {r["name"]: r["n"] for r in sizes}
    plan = {}
    for name, n in counts.items():
        m = n - 1
        plan[name] = (math.floor(m * 0.25 + 0.5), math.floor(m / 2), math.ceil(m / 2), math.floor(m * 0.75 + 0.5))
    targets = {k: sorted(set(v)) for k, v in plan.items()}
    if not plan:
        found = {}
    elif all(r["distinct"] <= DIRECT_RANK_MAX for r in sizes):
        found = _ranks_directly(value_counts(long_df), targets)
    else:
        found = values_at_ranks(long_df, targets)
    rows = [
        (name, int(counts[name]), found[(name, k25)], (found[(name, a)] + found[(name, b)]) / 2, found[(name, k75)])
        for name, (k25, a, b, k75) in plan.items()
    ]
    return spark.createDataFrame(rows, "name string, count bigint, q25 double, median double, q75 double")


def approx_quartiles(long_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(name, count, q25, median, q75) from Spark's mergeable quantile sketch: one pass,
    constant memory per column, rank error about 1/accuracy of the count."""
    return long_df.groupBy("name").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select(
        "name",
        "count",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q75"),
    )
