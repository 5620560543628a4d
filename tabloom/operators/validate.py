"""Data checks over generated (or landed) tables, each returning metrics and a verdict.

Every check is a lazy aggregate or join that returns a few rows.  Several figures of one
check are combined by stacking small aggregates and folding them with one ``groupBy``,
never with a cross join; key comparisons are exact and null-safe where stated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.dates import calendar_date_of

# Coverage ratings: above EXCELLENT is excellent, above PARTIAL is partial, else poor.
COVERAGE_EXCELLENT = 90.0
COVERAGE_PARTIAL = 50.0


def _fold(metrics: Sequence[tuple[str, DataFrame]], keys: Sequence[str]) -> DataFrame:
    """Stack named one-row metrics and fold them into one row per key, one column each."""
    stacked = reduce(lambda a, b: a.unionByName(b), [df for _, df in metrics])
    return stacked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name) for name, _ in metrics]
    )


def _metric(df: DataFrame, keys: dict[str, str], metric: str, value: Column) -> DataFrame:
    return df.agg(value.cast("bigint").alias("value")).select(
        *[F.lit(v).alias(k) for k, v in keys.items()], F.lit(metric).alias("metric"), "value"
    )


def check_temporal(df: DataFrame, date_col: str, batch_col: str = "batch_date") -> DataFrame:
    """Per batch: rows, first and last calendar date, span, and whether the batch starts
    on its own date.  Rows without a batch date (consolidated output) are exempt."""
    d = calendar_date_of(df, date_col)
    return (
        df.where(F.col(batch_col).isNotNull())
        .groupBy(batch_col)
        .agg(F.count(F.lit(1)).alias("rows"), F.min(d).alias("first_date"), F.max(d).alias("last_date"))
        .select(
            F.col(batch_col).alias("batch_date"),
            F.col("rows").cast("bigint"),
            "first_date",
            "last_date",
            F.datediff("last_date", "first_date").cast("int").alias("span_days"),
            F.when(F.col("first_date").isNotNull(), F.col("first_date") == F.col(batch_col)).alias("passed"),
        )
    )


def key_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct key tuples with their row counts (null is a key like any other)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))


def _key_sides(left: DataFrame, lk: str, right: DataFrame, rk: str) -> DataFrame:
    """Distinct keys of both sides with their row counts, matched exactly and null-safely
    by one full outer join of the two (already de-duplicated, so a hot key is one row)."""
    lc = key_counts(left, [lk]).select(F.col(lk).alias("_lk"), F.col("_rows").alias("_lrows"))
    rc = key_counts(right, [rk]).select(F.col(rk).alias("_rk"), F.col("_rows").alias("_rrows"))
    return lc.join(rc, lc["_lk"].eqNullSafe(rc["_rk"]), "full_outer")


def check_referential(child: DataFrame, fk: str, parent: DataFrame, pk: str, child_name: str, parent_name: str) -> DataFrame:
    """Rows and distinct keys on both sides and the distinct child keys with no parent
    (exact, null-safe), all from one join and one aggregate."""
    in_child, in_parent = F.col("_lrows").isNotNull(), F.col("_rrows").isNotNull()
    return _key_sides(child, fk, parent, pk).agg(
        F.coalesce(F.sum("_lrows"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.count_if(in_child).cast("bigint").alias("child_keys"),
        F.coalesce(F.sum("_rrows"), F.lit(0)).cast("bigint").alias("parent_rows"),
        F.count_if(in_parent).cast("bigint").alias("parent_keys"),
        F.count_if(in_child & ~in_parent).cast("bigint").alias("orphan_keys"),
    ).select(
        F.lit(child_name).alias("child"), F.lit(fk).alias("foreign_key"), F.lit(parent_name).alias("parent"),
        "child_rows", "child_keys", "parent_rows", "parent_keys", "orphan_keys",
        (F.col("orphan_keys") == 0).alias("passed"),
    )


def check_fanout(child: DataFrame, parent: DataFrame, child_name: str) -> DataFrame:
    """Child rows per parent row; null (check skipped) for an empty parent."""
    keys = {"child": child_name}
    folded = _fold(
        [
            ("child_rows", _metric(child, keys, "child_rows", F.count(F.lit(1)))),
            ("parent_rows", _metric(parent, keys, "parent_rows", F.count(F.lit(1)))),
        ],
        ["child"],
    )
    return folded.select(
        "child",
        F.col("child_rows").cast("bigint"),
        F.col("parent_rows").cast("bigint"),
        F.try_divide(F.col("child_rows").cast("double"), F.col("parent_rows").cast("double")).alias("ratio"),
    )


def coverage_rating(pct: Column) -> Column:
    return (
        F.when(pct > COVERAGE_EXCELLENT, F.lit("excellent"))
        .when(pct > COVERAGE_PARTIAL, F.lit("partial"))
        .otherwise(F.lit("poor"))
    )


def check_coverage(left: DataFrame, lk: str, right: DataFrame, rk: str) -> DataFrame:
    """Distinct values per side (null is a value), the values on both sides, and their
    share of the right side's values, from one join and one aggregate."""
    in_left, in_right = F.col("_lrows").isNotNull(), F.col("_rrows").isNotNull()
    counts = _key_sides(left, lk, right, rk).agg(
        F.count_if(in_left).cast("bigint").alias("left_keys"),
        F.count_if(in_right).cast("bigint").alias("right_keys"),
        F.count_if(in_left & in_right).cast("bigint").alias("common_keys"),
    )
    pct = F.when(F.col("right_keys") == 0, F.lit(0.0)).otherwise(F.col("common_keys") / F.col("right_keys") * 100.0)
    return counts.select("left_keys", "right_keys", "common_keys", pct.alias("coverage_pct")).withColumn(
        "rating", coverage_rating(F.col("coverage_pct"))
    )


def check_unique(df: DataFrame, keys: Sequence[str], dataset: str) -> DataFrame:
    """Rows, distinct key tuples (null equal to null) and duplicates = rows - distinct."""
    kc = key_counts(df, list(keys))
    return kc.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
    ).select(
        F.lit(dataset).alias("dataset"),
        F.lit(",".join(keys)).alias("key_column"),
        "rows",
        "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("duplicates"),
    ).withColumn("passed", F.col("duplicates") == 0)


def key_usage(columns: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """How often each key occurs in each of some columns: a row per key, a count per column.

    ``columns`` has (kind of key, name of the table, table, column); counts are named
    ``table.column``. Keys of one kind are compared across tables, exactly, null equal to
    null. However many columns a table has here, it is read once, and all keys share one shuffle.
    """
    parts, names = [], []
    for name, table in {name: table for _, name, table, _ in columns}.items():
        own = [(kind, column) for kind, other, _, column in columns if other == name]
        names += [f"{name}.{column}" for _, column in own]
        each = [F.struct(F.lit(k).alias("kind"), F.lit(f"{name}.{c}").alias("side"), F.col(c).cast("string").alias("key")) for k, c in own]
        parts.append(table.select(F.inline(F.array(*each))))
    long = reduce(lambda a, b: a.unionByName(b), parts)
    return long.groupBy("kind", "key").agg(*(F.count_if(F.col("side") == n).alias(n) for n in names))


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Each child key with no parent (exact, null-safe) and how many child rows use it."""
    ck = key_counts(child, [fk])
    pk_df = parent.select(F.col(pk).alias("_pk")).distinct()
    return ck.join(pk_df, ck[fk].eqNullSafe(pk_df["_pk"]), "left_anti").select(
        F.col(fk), F.col("_rows").cast("bigint").alias("lines")
    )


def late_arrivals(df: DataFrame, date_col: str, batch_col: str = "batch_date") -> DataFrame:
    """Rows per (landing day, days late) for rows landing after their event day."""
    late = F.datediff(F.col(batch_col), calendar_date_of(df, date_col))
    return (
        df.select(F.col(batch_col).alias("batch_date"), late.cast("int").alias("days_late"))
        .where(F.col("days_late") > 0)
        .groupBy("batch_date", "days_late")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )
