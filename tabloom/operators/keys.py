"""Parent key pools and exact-size key sampling, all distributed.

Sampling must give exactly ``n`` keys, the same keys for the same seed whatever the
partitioning, and must never rank a whole table in one task.  The building block is
``dense_index``: rows get a 0-based position in a total order by

1. cutting the order into coarse, order-preserving buckets (hash prefixes, or hours,
   with any hour heavier than a fixed bound cut by second, and any such second by exact
   timestamp and key prefix),
2. counting rows per bucket (a small table, joined back as running offsets), and
3. ranking only inside each bucket, every bucket in its own task.

A uniform random n-subset is then "the first n keys by a seeded hash", the most recent
keys are "the first n by timestamp descending", and draws with replacement are an
equi-join of ``range(n)`` against the indexed pool.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.functions.rand import hash64, uniform, uniform_index

# Hash buckets for random orders; ~pool/4096 keys are ranked per task.
HASH_BUCKET_BITS = 12
# A pool up to this many keys is broadcast to the draws; beyond it, a shuffle join.
BROADCAST_POOL_ROWS = 1_000_000


class EmptyPoolError(ValueError):
    """A key pool with no usable key."""


def hash_priority(seed: int, key: Column, purpose: str = "pick") -> Column:
    return hash64(seed, purpose, key)


def hash_bucket(priority: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Order-preserving coarse bucket of a signed 64-bit priority."""
    return F.shiftright(priority, 64 - bits)


# An hour (or second) holding more keys than this is split further for ranking.
HEAVY_BUCKET_ROWS = 1_000_000
# Ranges of keys that split one exact timestamp shared by very many of them.
KEY_RANGES = 256
_NULL_BUCKET = 2**62


def _wall_hours(ts: Column) -> Column:
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(ts)


def _second_bucket(ts: Column, heavy_hours: list[int] | None) -> Column:
    hour = -_wall_hours(ts)
    scaled = hour * 3600
    if heavy_hours:
        second_of_hour = F.minute(ts) * 60 + F.second(ts).cast("int")
        scaled = F.when(hour.isin(heavy_hours), scaled + (3599 - second_of_hour)).otherwise(scaled)
    return F.coalesce(scaled, F.lit(_NULL_BUCKET)).cast("bigint")


def recency_bucket(
    ts: Column, heavy_hours: list[int] | None = None, heavy_seconds: list[int] | None = None, key: Column | None = None, bounds: list | None = None
) -> Column:
    """Order-preserving bucket for 'latest first, then key', nulls last.

    One bucket per hour; inside heavy hours one per second; inside heavy seconds one per
    exact timestamp and range of keys, which splits even a single timestamp shared by a
    third of all keys. Rows without a timestamp are split in the same way."""
    second = _second_bucket(ts, heavy_hours)
    micros, part = F.lit(0).cast("bigint"), F.lit(0)
    if heavy_seconds and key is not None:
        hot = second.isin(heavy_seconds)
        micros = F.when(hot & ts.isNotNull(), -F.unix_micros(ts.cast("timestamp"))).otherwise(micros)
        if bounds:
            part = F.when(hot, F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= key))).otherwise(part)
    return F.struct(second.alias("s"), micros.alias("u"), part.alias("k"))


def heavy_hours(df: DataFrame, ts: str, group: list[str] | None = None) -> list[int]:
    """Hours (as bucket keys) holding more than ``HEAVY_BUCKET_ROWS`` rows; the per-hour
    counts are bounded by the number of hours spanned."""
    hour = (-_wall_hours(F.col(ts))).alias("_hour")
    counts = df.groupBy(*(group or []), hour).agg(F.count(F.lit(1)).alias("_n"))
    return sorted({r["_hour"] for r in counts.where(F.col("_n") > HEAVY_BUCKET_ROWS).collect() if r["_hour"] is not None})


def heavy_seconds(df: DataFrame, ts: str, hours: list[int], group: list[str] | None = None) -> list[int]:
    """Second buckets inside the given heavy hours, and that of rows without a time, that hold too many rows."""
    second = _second_bucket(F.col(ts), hours).alias("_second")
    counts = (
        df.where((-_wall_hours(F.col(ts))).isin(hours) | F.col(ts).isNull())
        .groupBy(*(group or []), second)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return sorted({r["_second"] for r in counts.where(F.col("_n") > HEAVY_BUCKET_ROWS).collect()})


def dense_index(
    df: DataFrame,
    bucket: Column,
    order: list[Column],
    limit: int | None = None,
    index_col: str = "idx",
    group: list[str] | None = None,
) -> DataFrame:
    """Add a 0-based position in the total order ``order`` (``bucket`` must be a coarsening
    of it), counted separately within each ``group`` if given.  With ``limit``, only rows
    at positions below it are kept, and buckets wholly past the limit are never ranked.

    The bucket-count table (groups x buckets rows) is small, but it is joined back on the
    bucket keys without a broadcast hint: the ranking window needs the rows partitioned by
    those same keys, so the join shares that one shuffle whatever the table's size.  Each
    (group, bucket) is ranked in its own task."""
    group = list(group or [])
    keys = [*group, "_bucket"]
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if limit is not None:
        offsets = offsets.filter(F.col("_offset") < F.lit(limit))
    within = Window.partitionBy(*keys).orderBy(*order)
    out = (
        b.join(offsets, keys)
        .withColumn(index_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("_bucket", "_offset")
    )
    return out.filter(F.col(index_col) < F.lit(limit)) if limit is not None else out


def key_pool(generated: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys of the generated side, or of the history side only when the
    generated side has none; both empty is an error."""
    gen = generated.select(key).where(F.col(key).isNotNull()).distinct()
    if not gen.isEmpty():
        return gen
    hist = history.select(key).where(F.col(key).isNotNull()).distinct()
    if not hist.isEmpty():
        return hist
    raise EmptyPoolError(f"no {key} on either the generated or the history side")


def random_order(pool: DataFrame, key: str, seed: int) -> tuple[Column, list[Column]]:
    pr = hash_priority(seed, F.col(key))
    return hash_bucket(pr), [pr, F.col(key)]


def recent_order(
    ts: str, key: str, heavy: list[int] | None = None, hot_seconds: list[int] | None = None, bounds: list | None = None
) -> tuple[Column, list[Column]]:
    bucket = recency_bucket(F.col(ts), heavy, hot_seconds, F.col(key), bounds)
    return bucket, [F.col(ts).desc_nulls_last(), F.col(key).asc()]


def key_bounds(df: DataFrame, ts: str, key: str, hours: list[int], seconds: list[int]) -> list:
    """Boundaries that cut the keys of heavy seconds into ranges of about equal size: a fixed number of those keys, by hash."""
    if not seconds:
        return []
    hot = df.where(_second_bucket(F.col(ts), hours).isin(seconds) & F.col(key).isNotNull()).select(key)
    return sorted({r[0] for r in hot.orderBy(F.xxhash64(key)).limit(KEY_RANGES).collect()})


def recency_split(df: DataFrame, ts: str, key: str, group: list[str] | None = None) -> tuple[list[int], list[int], list]:
    """Heavy hours, heavy seconds inside them, and what splits their keys (usually all empty)."""
    hours = heavy_hours(df, ts, group)
    seconds = heavy_seconds(df, ts, hours, group)
    return hours, seconds, key_bounds(df, ts, key, hours, seconds)


def sample_random(pool: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, pool)`` distinct keys, a uniformly random subset: the first n by a
    seeded hash.  Output (key, idx) with idx 0..n-1."""
    bucket, order = random_order(pool, key, seed)
    return dense_index(pool.select(key), bucket, order, limit=n).select(key, "idx")


def sample_recent(pool: DataFrame, key: str, ts: str, n: int) -> DataFrame:
    """The ``n`` keys with the latest ``ts``, ties by key ascending; (key, ts, idx)."""
    if n <= 0:
        return pool.select(key, ts, F.lit(0).cast("bigint").alias("idx")).limit(0)
    bucket, order = recent_order(ts, key, *recency_split(pool, ts, key))
    return dense_index(pool.select(key, ts), bucket, order, limit=n)


def index_pool(pool: DataFrame, key: str, seed: int) -> DataFrame:
    """Every pool key with a dense 0-based index in a seeded random order."""
    bucket, order = random_order(pool, key, seed)
    return dense_index(pool.select(key), bucket, order)


def draw_with_replacement(
    spark: SparkSession, pool: DataFrame, key: str, n: int, seed: int, pool_size: int | None = None, draw_col: str = "draw"
) -> DataFrame:
    """``n`` independent uniform draws from the pool, numbered 0..n-1: (draw, key)."""
    size = pool.count() if pool_size is None else pool_size
    if size == 0:
        raise EmptyPoolError(f"cannot draw {key} from an empty pool")
    indexed = index_pool(pool, key, seed)
    draws = spark.range(n).select(
        F.col("id").alias(draw_col), uniform_index(uniform(seed, "draw", key, F.col("id")), size).alias("idx")
    )
    side = F.broadcast(indexed) if size <= BROADCAST_POOL_ROWS else indexed
    return draws.join(side, "idx").select(draw_col, key)


@dataclass(frozen=True)
class Dependency:
    """A foreign key filled from a parent pool by a sampling strategy."""

    foreign_key: str
    parent_key: str
    strategy: str  # 'random' or 'recent'; anything else behaves as 'random'
    order_by: str | None = None  # timestamp column of the pool, for 'recent'


def numbered(pool: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Distinct pool keys with positions 0..size-1 in the order of their hash, and the size.

    Only the counts of the hash buckets, a fixed number, reach the driver; they turn places
    within buckets into positions, without a join.
    """
    bucket = (hash_bucket(F.xxhash64(key)) + 2 ** (HASH_BUCKET_BITS - 1)).cast("int")
    placed = pool.select(key).withColumn("_bucket", bucket)
    counts = dict(placed.groupBy("_bucket").count().collect())
    before = [0, *accumulate(counts.get(i, 0) for i in range(2**HASH_BUCKET_BITS))]
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    offset = F.split(F.lit(",".join(map(str, before))), ",")[F.col("_bucket")].cast("bigint")
    return placed.select(key, (offset + within).alias("idx")), before[-1]


def shuffled_position(row: Column, size: int, seed: int) -> Column:
    """A seeded bijection of 0..size-1: different rows get different positions."""
    step = 1 + random.Random(seed).randrange(min(size, 1 << 20))
    while math.gcd(step, size) > 1:
        step += 1
    return F.pmod(row.cast("bigint") * F.lit(step) + F.lit(random.Random(seed + 1).randrange(size)), F.lit(size).cast("bigint"))


def attach_key(rows: DataFrame, row_col: str, n: int, pool: DataFrame, dep: Dependency, seed: int) -> DataFrame:
    """Fill a dependency's foreign key of ``n`` rows, numbered 0..n-1, by one join on pool positions.

    When ``n`` exceeds the pool, every strategy falls back to uniform draws with replacement;
    otherwise 'recent' takes the n latest keys and 'random' n distinct ones.
    """
    key, row = dep.parent_key, F.col(row_col)
    if dep.strategy == "recent" and n <= (size := pool.count()):
        found, position = sample_recent(pool, key, dep.order_by, n), row
        size = n
    else:
        found, size = numbered(pool, key)
        if size == 0:
            raise EmptyPoolError(f"no parent key for {dep.foreign_key}")
        draw = uniform_index(uniform(seed, "draw", key, row), size)
        position = shuffled_position(row, size, seed) if n <= size else draw
    side = found.select(F.col(key).alias(dep.foreign_key), F.col("idx").alias("_position"))
    side = F.broadcast(side) if size <= BROADCAST_POOL_ROWS else side
    return rows.drop(dep.foreign_key).withColumn("_position", position.cast("bigint")).join(side, "_position", "left").drop("_position")


def assign_foreign_keys(
    spark: SparkSession, rows: DataFrame, row_col: str, pools: dict[str, DataFrame], deps: list[Dependency], seed: int
) -> DataFrame:
    """Fill each dependency's foreign key of ``rows`` (numbered 0..n-1 in ``row_col``).

    ``pools`` maps a foreign key to its parent pool (distinct keys, plus the timestamp for
    'recent').  Each dependency adds one equi-join.
    """
    n = rows.count()
    for i, dep in enumerate(deps):
        rows = attach_key(rows, row_col, n, pools[dep.foreign_key], dep, seed + 7919 * (i + 1))
    return rows


def related_rows(df: DataFrame, keys: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One projected row per listed key that occurs in ``df`` (the least row, so the
    choice is deterministic); no match at all is an error."""
    matched = df.join(keys.select(key).distinct(), key, "left_semi").select(key, *columns)
    rest = [c for c in columns if c != key]
    one = matched.groupBy(key).agg(F.min(F.struct(*rest)).alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in rest])
    if one.isEmpty():
        raise LookupError(f"no row matches any of the requested {key} values")
    return one
