"""Column profiles: the statistics that drive look-alike generation.

A profile has one row per column (schema in ``PROFILE_SCHEMA``).  It is built from
three kinds of distributed work, each a few short jobs whose results are bounded by the
number of columns and are collected as soon as they are ready:

* one wide aggregate over the table for fixed-size statistics (counts, nulls, min, max,
  mean, std, mean length, true counts);
* distinct value counts of the string columns, from which distinct counts, the < 100
  categorical value sets and the k smallest samples are read (Spark limits each top-k
  per column map-side, so no task ever sees a whole column);
* exact numeric order statistics via bucketed ranks (``quantiles``).

Only the profile itself, a bounded handful of values per column, ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.functions.dates import is_datetime_type, wallclock
from tabloom.operators.quantiles import exact_quartiles, long_numeric

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)

# Classification thresholds for string columns.
ID_DISTINCT_RATIO = 0.95
CATEGORICAL_MAX_DISTINCT = 100
ID_SAMPLES = 10
ID_LENGTH_SAMPLES = 100
TEXT_SAMPLES = 50

# Id pattern by character length of the first sample.
ID_PATTERN_BY_LENGTH = {32: "hash32", 36: "uuid", 64: "hash64"}

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("null_rate", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("q25", T.DoubleType()),
        T.StructField("q75", T.DoubleType()),
        T.StructField("n_unique", T.LongType()),
        T.StructField("id_pattern", T.StringType()),
        T.StructField("avg_length", T.DoubleType()),
        T.StructField("sample_ids", T.ArrayType(T.StringType())),
        T.StructField("unique_values", T.ArrayType(T.StringType())),
        T.StructField("sample_values", T.ArrayType(T.StringType())),
        T.StructField("min_ts", T.TimestampNTZType()),
        T.StructField("max_ts", T.TimestampNTZType()),
        T.StructField("range_days", T.LongType()),
        T.StructField("true_count", T.LongType()),
        T.StructField("true_rate", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]
)


def kind_of(dtype: T.DataType) -> str:
    """Physical family of a Spark type: numeric, string, datetime, boolean or other."""
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "string"
    if is_datetime_type(dtype):
        return "datetime"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return "other"


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    return [f.name for f in df.schema.fields if kind_of(f.dataType) == kind]


def is_id_name(name: str) -> bool:
    lowered = name.lower()
    return "_id" in lowered or lowered.endswith("id")


@dataclass(frozen=True)
class ProfileParts:
    """Which expensive parts to compute; the cheap wide aggregate always runs.

    Without ``ids``, the values of columns that are ids by name aren't counted, so that
    they are never shuffled."""

    strings: bool = True
    samples: bool = True
    quantiles: bool = True
    ids: bool = True


ALL_PARTS = ProfileParts()
CLASSIFY_ONLY = ProfileParts(strings=True, samples=False, quantiles=False, ids=False)
# Generation reads moments, bounds, value sets, samples and the length of ids, never the quartiles.
FOR_GENERATION = ProfileParts(strings=True, samples=True, quantiles=False, ids=False)


_WIDE_SCHEMA = (
    "total_count bigint, name string, ordinal int, dtype string, kind string, null_count bigint, min double, "
    "max double, mean double, std double, avg_length double, min_length int, max_length int, min_ts timestamp_ntz, max_ts timestamp_ntz, true_count bigint"
)


def _wide_stats(df: DataFrame) -> DataFrame:
    """One aggregate pass over the table; its single result row (bounded by the number
    of columns) becomes one row per column."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("__total")]
    plan = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        kind = kind_of(f.dataType)
        p = f"__{i}_"
        aggs.append(F.count_if(c.isNull()).alias(p + "nulls"))
        if kind == "numeric":
            v = c.cast("double")
            aggs += [F.min(v).alias(p + "min"), F.max(v).alias(p + "max"), F.avg(v).alias(p + "mean"),
                     F.stddev_samp(v).alias(p + "std")]
        elif kind == "string":
            aggs += [f(F.length(c)).alias(p + name) for name, f in (("avg_length", F.avg), ("min_length", F.min), ("max_length", F.max))]
        elif kind == "datetime":
            w = wallclock(c, f.dataType)
            aggs += [F.min(w).alias(p + "min_ts"), F.max(w).alias(p + "max_ts")]
        elif kind == "boolean":
            aggs.append(F.count_if(c).alias(p + "true_count"))
        plan.append((i, f, kind, p))
    if not plan:
        raise ValueError("table has no columns")
    row = df.agg(*aggs).first().asDict()
    got = row.get
    rows = [
        (
            row["__total"], f.name, i + 1, f.dataType.simpleString(), kind, got(p + "nulls"),
            got(p + "min"), got(p + "max"), got(p + "mean"), got(p + "std"), got(p + "avg_length"),
            got(p + "min_length"), got(p + "max_length"), got(p + "min_ts"), got(p + "max_ts"), got(p + "true_count"),
        )
        for i, f, kind, p in plan
    ]
    return df.sparkSession.createDataFrame(rows, _WIDE_SCHEMA)


def _long_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).filter(F.col("value").isNotNull())


def _string_stats(df: DataFrame, columns: Sequence[str], samples: bool) -> DataFrame:
    """Per string column: distinct non-null count, and when asked the categorical value
    set (under 100 values) and the 100 smallest distinct values."""
    vc = _long_strings(df, columns).groupBy("name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    stats = vc.groupBy("name").agg(F.count(F.lit(1)).alias("n_unique"))
    if not samples:
        return df.sparkSession.createDataFrame([(r["name"], r["n_unique"]) for r in stats.collect()], "name string, n_unique bigint")
    smallest = Window.partitionBy("name").orderBy("value")
    heads = (
        vc.withColumn("rn", F.row_number().over(smallest))
        .filter(F.col("rn") <= ID_LENGTH_SAMPLES)
        .groupBy("name")
        .agg(F.sort_array(F.collect_list(F.struct("rn", "value"))).alias("head"))
        .select("name", F.transform("head", lambda s: s["value"]).alias("head"))
    )
    small = stats.filter(F.col("n_unique") < CATEGORICAL_MAX_DISTINCT).select("name")
    sets = (
        vc.join(F.broadcast(small), "name")
        .groupBy("name")
        .agg(F.sort_array(F.collect_list("value")).alias("value_set"))
    )
    # Bounded: one row per column with at most 100 head values and 99 set values.
    rows = stats.join(heads, "name", "left").join(sets, "name", "left").collect()
    return df.sparkSession.createDataFrame(
        [(r["name"], r["n_unique"], r["head"], r["value_set"]) for r in rows],
        "name string, n_unique bigint, head array<string>, value_set array<string>",
    )


def _classify(kind: Column, total: Column, nulls: Column, n_unique: Column, name_is_id: Column) -> Column:
    non_null = total - nulls
    string_type = (
        F.when(name_is_id, F.lit("id"))
        .when(F.try_divide(n_unique, non_null) > ID_DISTINCT_RATIO, F.lit("id"))
        .when(n_unique < CATEGORICAL_MAX_DISTINCT, F.lit("categorical"))
        .otherwise(F.lit("text"))
    )
    return (
        F.when((total == 0) | (non_null == 0), F.lit("unknown"))
        .when(kind == "numeric", F.lit("numeric"))
        .when(kind == "datetime", F.lit("datetime"))
        .when(kind == "boolean", F.lit("boolean"))
        .when(kind == "string", string_type)
        .otherwise(F.lit("unknown"))
    )


def profile_table(
    df: DataFrame, dataset: str, parts: ProfileParts = ALL_PARTS, type_overrides: dict[str, str] | None = None
) -> DataFrame:
    """Profile every column of ``df`` into ``PROFILE_SCHEMA`` rows.

    ``type_overrides`` forces the semantic type of named string columns (say, treating a
    near-unique comment column as free text rather than as an id)."""
    wide = _wide_stats(df)
    strings = columns_of_kind(df, "string")
    if not parts.ids:
        # ids of one length need no sample to tell their pattern
        told = {r["name"] for r in wide.collect() if is_id_name(r["name"]) and (not parts.samples or r["min_length"] == r["max_length"])}
        strings = [c for c in strings if c not in told]
    numerics = columns_of_kind(df, "numeric")
    if parts.strings and strings:
        wide = wide.join(_string_stats(df, strings, parts.samples), "name", "left")
    if parts.quantiles and numerics:
        wide = wide.join(exact_quartiles(long_numeric(df, numerics)).drop("count"), "name", "left")
    have = set(wide.columns)

    def opt(name: str, dtype: str) -> Column:
        return F.col(name) if name in have else F.lit(None).cast(dtype)

    id_names = [f.name for f in df.schema.fields if is_id_name(f.name)]
    name_is_id = F.col("name").isin(id_names) if id_names else F.lit(False)
    n_unique = opt("n_unique", "bigint")
    ctype = _classify(F.col("kind"), F.col("total_count"), F.col("null_count"), F.coalesce(n_unique, F.lit(0)), name_is_id)
    for col_name, forced in (type_overrides or {}).items():
        ctype = F.when((F.col("name") == col_name) & (ctype != "unknown"), F.lit(forced)).otherwise(ctype)
    head = opt("head", "array<string>")
    value_set = opt("value_set", "array<string>")
    same_len = F.when(F.col("min_length") == F.col("max_length"), F.col("min_length"))
    first_len = F.coalesce(F.length(F.element_at(head, 1)), same_len)
    pattern = F.coalesce(
        *[F.when(first_len == n, F.lit(p)) for n, p in ID_PATTERN_BY_LENGTH.items()], F.lit("custom")
    )
    non_null = F.col("total_count") - F.col("null_count")
    typed = F.col("type")
    std = F.when((F.col("kind") == "numeric") & (non_null >= 1), F.coalesce(F.col("std"), F.lit(0.0)))
    out = wide.withColumn("type", ctype).select(
        F.lit(dataset).alias("dataset"),
        "name",
        F.col("ordinal").cast("int"),
        "dtype",
        "type",
        "total_count",
        "null_count",
        F.when(F.col("total_count") == 0, F.lit(1.0)).otherwise(F.col("null_count") / F.col("total_count")).alias("null_rate"),
        "min",
        "max",
        "mean",
        opt("median", "double").alias("median"),
        std.alias("std"),
        opt("q25", "double").alias("q25"),
        opt("q75", "double").alias("q75"),
        F.when(F.col("kind") == "string", F.coalesce(n_unique, F.lit(0))).cast("bigint").alias("n_unique"),
        F.when((typed == "id") & first_len.isNotNull(), pattern).alias("id_pattern"),
        F.when(typed == "id", F.aggregate(head, F.lit(0.0), lambda acc, s: acc + F.length(s)) / F.size(head))
        .when(typed == "text", F.col("avg_length"))
        .alias("avg_length"),
        F.when(typed == "id", F.slice(head, 1, ID_SAMPLES)).alias("sample_ids"),
        F.when(typed == "categorical", value_set).alias("unique_values"),
        F.when(typed == "text", F.slice(head, 1, TEXT_SAMPLES)).alias("sample_values"),
        "min_ts",
        "max_ts",
        F.expr("timestampdiff(DAY, min_ts, max_ts)").cast("bigint").alias("range_days"),
        "true_count",
        F.when(F.col("kind") == "boolean", F.coalesce(F.try_divide(F.col("true_count"), F.col("total_count")), F.lit(0.0)))
        .alias("true_rate"),
        F.when(F.col("kind") == "other", F.lit("unsupported type: generated as null")).alias("note"),
    )
    return out


def classify_table(df: DataFrame, dataset: str) -> DataFrame:
    """(dataset, name, ordinal, dtype, type) for every column."""
    return profile_table(df, dataset, CLASSIFY_ONLY).select("dataset", "name", "ordinal", "dtype", "type")


def max_calendar_date(df: DataFrame, column: str) -> Column:
    """Aggregate expression: latest calendar date of a date-like column, taken as written."""
    return F.max(F.to_date(wallclock(F.col(column), df.schema[column].dataType)))


def profile_rows(profile: DataFrame) -> list[dict]:
    """Collect a profile (bounded: one row per column) in ordinal order for generation."""
    return [r.asDict(recursive=True) for r in profile.orderBy("ordinal").collect()]
