"""Profile-driven synthesis of look-alike rows as pure column expressions.

A collected profile (one row per column, bounded in size) becomes one literal-laden
expression per column over ``spark.range(n)``: no shuffle, no Python per row, and every
value is a function of (seed, dataset, column, day or run tag, row number), so the output
is the same on any number of partitions and a rerun of a day rewrites identical rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.rand import hex_id, standard_normal, uniform, uniform_index

MAIN_DATE_HINTS = ("purchase", "created", "date")
INTEGER_DTYPES = {"tinyint", "smallint", "int", "bigint"}
SECONDS_PER_DAY = 86400
ROWS_PER_PARTITION = 1_000_000


def _ts_literal(value) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _typed_null(prof: Mapping) -> Column:
    return F.lit(None).cast(prof["dtype"])


class RowCoords:
    """Where a generated cell sits: the row number and the day or run tag of its batch."""

    def __init__(self, row: Column, tag: Column, day: Column | None = None):
        self.row, self.tag, self.day = row, tag, day

    def parts(self, dataset: str, column: str, purpose: str) -> list:
        return [dataset, column, purpose, self.tag, self.row]


def null_mask(value: Column, prof: Mapping, seed: int, dataset: str, at: RowCoords) -> Column:
    """Null with probability ``null_rate``; columns of unknown type are null everywhere."""
    if prof["type"] == "unknown":
        return _typed_null(prof)
    rate = float(prof["null_rate"] or 0.0)
    if rate <= 0.0:
        return value
    return F.when(uniform(seed, *at.parts(dataset, prof["name"], "null")) >= F.lit(rate), value)


def id_values(prof: Mapping, seed: int, dataset: str, at: RowCoords) -> Column:
    return hex_id(prof.get("id_pattern") or "custom", seed, dataset, prof["name"], at.tag, at.row)


def numeric_values(prof: Mapping, seed: int, dataset: str, at: RowCoords) -> Column:
    """Normal(mean, std), rounded like the source type and then clamped to [min, max]."""
    mean, std = float(prof["mean"]), float(prof["std"] or 0.0)
    if std <= 0.0:
        std = 0.1 * abs(mean) if mean != 0.0 else 1.0
    z = standard_normal(seed, *at.parts(dataset, prof["name"], "value"))
    decimals = 0 if prof["dtype"] in INTEGER_DTYPES else 2
    rounded = F.round(F.lit(mean) + F.lit(std) * z, decimals)
    return F.least(F.greatest(rounded, F.lit(float(prof["min"]))), F.lit(float(prof["max"]))).cast(prof["dtype"])


def choice_values(values: Sequence[str] | None, prof: Mapping, seed: int, dataset: str, at: RowCoords) -> Column:
    """Uniform choice from a value list, ignoring source frequencies; null if empty."""
    if not values:
        return _typed_null(prof)
    arr = F.array(*[F.lit(v) for v in values])
    idx = uniform_index(uniform(seed, *at.parts(dataset, prof["name"], "choice")), len(values)) + 1
    return F.element_at(arr, idx.cast("int"))


def day_timestamps(prof: Mapping, seed: int, dataset: str, at: RowCoords) -> Column:
    """Midnight of the row's day plus 0..86399 whole seconds."""
    secs = uniform_index(uniform(seed, *at.parts(dataset, prof["name"], "second")), SECONDS_PER_DAY)
    midnight = at.day.cast("timestamp_ntz")
    return F.timestamp_add("SECOND", secs, midnight).cast(prof["dtype"])


def range_timestamps(prof: Mapping, seed: int, dataset: str, at: RowCoords) -> Column:
    """min_ts plus 0..range_days whole days, keeping min_ts's time of day; the current
    time when the bounds are missing."""
    if prof.get("min_ts") is None or prof.get("range_days") is None:
        return F.localtimestamp().cast(prof["dtype"])
    k = uniform_index(uniform(seed, *at.parts(dataset, prof["name"], "day")), int(prof["range_days"]) + 1)
    return F.timestamp_add("DAY", k, _ts_literal(prof["min_ts"])).cast(prof["dtype"])


def boolean_values(prof: Mapping, seed: int, dataset: str, at: RowCoords) -> Column:
    """True with the source's true share among non-null values (0.5 when it has none).

    The share excludes nulls because the null mask is applied afterwards."""
    non_null = int(prof["total_count"] or 0) - int(prof["null_count"] or 0)
    rate = (int(prof["true_count"] or 0) / non_null) if non_null > 0 else 0.5
    return uniform(seed, *at.parts(dataset, prof["name"], "flag")) < F.lit(rate)


def main_date_column(profile: Sequence[Mapping]) -> str | None:
    """First datetime column whose name hints at the event date."""
    for prof in sorted(profile, key=lambda p: p["ordinal"]):
        if prof["type"] == "datetime" and any(h in prof["name"].lower() for h in MAIN_DATE_HINTS):
            return prof["name"]
    return None


def column_values(prof: Mapping, seed: int, dataset: str, at: RowCoords, on_day: bool) -> Column:
    """Generated values of one column before the null mask."""
    t = prof["type"]
    if t == "id":
        return id_values(prof, seed, dataset, at)
    if t == "numeric":
        return numeric_values(prof, seed, dataset, at)
    if t == "categorical":
        return choice_values(prof.get("unique_values"), prof, seed, dataset, at)
    if t == "text":
        return choice_values(prof.get("sample_values"), prof, seed, dataset, at)
    if t == "datetime":
        if on_day and at.day is not None:
            return day_timestamps(prof, seed, dataset, at)
        return range_timestamps(prof, seed, dataset, at)
    if t == "boolean":
        return boolean_values(prof, seed, dataset, at)
    return _typed_null(prof)


def column_expr(prof: Mapping, seed: int, dataset: str, at: RowCoords, on_day: bool = False) -> Column:
    """One generated column: values by type, then the null mask, in the source type."""
    return null_mask(column_values(prof, seed, dataset, at, on_day), prof, seed, dataset, at).cast(prof["dtype"]).alias(prof["name"])


def synth_columns(
    rows: DataFrame,
    profile: Sequence[Mapping],
    seed: int,
    dataset: str,
    at: RowCoords,
    overrides: Mapping[str, Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Generate every profiled column, in source order, over a frame of row coordinates.

    ``overrides`` replaces a column's expression (foreign keys, the landing date).
    """
    overrides = dict(overrides or {})
    main = main_date_column(profile) if at.day is not None else None
    exprs = []
    for prof in sorted(profile, key=lambda p: p["ordinal"]):
        name = prof["name"]
        if name in overrides:
            exprs.append(overrides[name].cast(prof["dtype"]).alias(name))
        else:
            exprs.append(column_expr(prof, seed, dataset, at, on_day=(name == main)))
    return rows.select(*[F.col(k) for k in keep], *exprs)


def row_frame(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """``range(n)`` with enough partitions to spread the generation over the cluster."""
    parts = partitions or max(spark.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_PARTITION))
    return spark.range(0, n, 1, parts).withColumnRenamed("id", "row_no")


def synth_table(
    spark: SparkSession,
    profile: Sequence[Mapping],
    n: int,
    seed: int,
    dataset: str,
    day=None,
    run_tag: str | None = None,
    overrides: Mapping[str, Column] | None = None,
    keep_row_no: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` look-alike rows of a profiled dataset.

    With ``day`` (a ``datetime.date``), the main date column falls on that day.  The day, or
    ``run_tag`` if given, is part of every hash, so different batches never repeat ids.
    """
    tag = F.lit(run_tag or (day.isoformat() if day is not None else "undated"))
    at = RowCoords(F.col("row_no"), tag, F.lit(day) if day is not None else None)
    return synth_columns(row_frame(spark, n, partitions), profile, seed, dataset, at, overrides, ["row_no"] if keep_row_no else [])
