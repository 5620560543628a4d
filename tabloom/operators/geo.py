"""Postal-region enrichment: state, city and jittered coordinates for a postal prefix.

The region lookup is a dimension table with one row per (region, city); its size is a
property of the postal system, not of the data, so it is collapsed to one row per region
(cities as an array); Spark broadcasts it while it is small.  A prefix ``p`` belongs to the
one-digit region ``p div 10000``, else to the two-digit region ``p div 1000``, else to
one-digit region 1; ``most_specific_first`` tries the two-digit region first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.rand import uniform, uniform_index

# Offset applied to each coordinate, and decimals kept.
JITTER_DEGREES = 0.1
COORD_DECIMALS = 6
DEFAULT_REGION = 1


def region_table(regions: DataFrame) -> DataFrame:
    """One row per (prefix_digits, prefix): state and its cities with coordinates."""
    return regions.groupBy("prefix_digits", "prefix").agg(
        F.min("state").alias("state"),
        F.sort_array(F.collect_list(F.struct("city", "lat", "lng"))).alias("cities"),
    )


def _level(table: DataFrame, digits: int, tag: str) -> DataFrame:
    return table.filter(F.col("prefix_digits") == digits).select(
        F.col("prefix").cast("bigint").alias(f"_{tag}_key"),
        F.struct("state", "cities").alias(f"_{tag}"),
    )


def enrich_region(
    df: DataFrame,
    prefix: Column,
    regions: DataFrame,
    seed: int,
    most_specific_first: bool = False,
    salt: Column | None = None,
) -> DataFrame:
    """Add ``state``, ``city``, ``lat``, ``lng`` for the normalised prefix ``prefix``.

    ``salt`` identifies the row for the seeded city choice and jitter (default: the
    prefix itself plus the row's columns hashed), so the same seed gives the same output.
    """
    table = region_table(regions)
    salt = salt if salt is not None else F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    one = _level(table, 1, "r1")
    two = _level(table, 2, "r2")
    # The fallback region is one row: carried as a literal rather than joined.
    fallback = table.filter((F.col("prefix_digits") == 1) & (F.col("prefix") == DEFAULT_REGION)).first()
    default = (
        F.struct(
            F.lit(fallback["state"]).alias("state"),
            F.array(*[F.struct(F.lit(c["city"]).alias("city"), F.lit(c["lat"]).alias("lat"), F.lit(c["lng"]).alias("lng"))
                      for c in fallback["cities"]]).alias("cities"),
        )
        if fallback is not None
        else F.lit(None)
    )
    out = (
        df.withColumn("_p", prefix.cast("bigint"))
        .withColumn("_salt", salt)
        .withColumn("_r1_key", F.floor(F.col("_p") / 10000).cast("bigint"))
        .withColumn("_r2_key", F.floor(F.col("_p") / 1000).cast("bigint"))
        .join(one, "_r1_key", "left")
        .join(two, "_r2_key", "left")
        .withColumn("_rd", default)
    )
    order = ["_r2", "_r1", "_rd"] if most_specific_first else ["_r1", "_r2", "_rd"]
    region = F.coalesce(*[F.col(c) for c in order])
    cities = region["cities"]
    pick = uniform_index(uniform(seed, "city", F.col("_salt")), F.size(cities)) + 1
    city = F.element_at(cities, pick.cast("int"))
    jitter_lat = (uniform(seed, "lat", F.col("_salt")) * 2 - 1) * JITTER_DEGREES
    jitter_lng = (uniform(seed, "lng", F.col("_salt")) * 2 - 1) * JITTER_DEGREES
    return (
        out.withColumn("_region", region)
        .withColumn("_city", F.when(F.col("_p").isNotNull(), city))
        .withColumn("state", F.when(F.col("_p").isNotNull(), F.col("_region.state")))
        .withColumn("city", F.col("_city.city"))
        .withColumn("lat", F.round(F.col("_city.lat") + jitter_lat, COORD_DECIMALS))
        .withColumn("lng", F.round(F.col("_city.lng") + jitter_lng, COORD_DECIMALS))
        .drop("_p", "_salt", "_r1_key", "_r2_key", "_r1", "_r2", "_rd", "_region", "_city")
    )
