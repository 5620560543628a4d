"""How far generated rows drift from the source that they were profiled from."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.concurrency import map_concurrently
from tabloom.operators.profile import FOR_GENERATION, columns_of_kind, profile_rows, profile_table
from tabloom.operators.synth import synth_table
from tabloom.sources.parquet import read_table

SEED = 20240901
ROWS = 50_000
DATASETS = ("customers", "sellers", "products", "shop_orders", "order_items", "order_payments", "order_reviews")
SCHEMA = (
    "dataset string, name string, type string, source_null_rate double, generated_null_rate double, "
    "source_mean double, generated_mean double"
)


def null_rates_and_means(df: DataFrame) -> dict[str, tuple[float, float | None]]:
    """Of each column the share of nulls and, if it is numeric, the mean, in one pass."""
    numeric = columns_of_kind(df, "numeric")
    total = F.count(F.lit(1))
    rates = [F.coalesce(F.try_divide(F.count_if(F.col(c).isNull()), total), F.lit(1.0)) for c in df.columns]
    means = [F.avg(F.col(c).cast("double")) if c in numeric else F.lit(None) for c in df.columns]
    row = df.agg(F.array(*rates), F.array(*(m.cast("double") for m in means))).first()
    return dict(zip(df.columns, zip(*row)))


def shared_values(sides: Mapping[str, tuple[DataFrame, DataFrame, list[str]]]) -> DataFrame:
    """(dataset, name, value_coverage, unknown_values) of some columns of source and generated tables.

    The values of all columns of all tables meet in one aggregate, by dataset, column and value.
    """
    parts = []
    for dataset, (source, generated, columns) in sides.items():
        values = F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns]))
        for df, new in ((source, False), (generated, True)):
            parts.append(df.select(F.lit(dataset).alias("dataset"), F.lit(new).alias("new"), values).where("value is not null"))
    seen = reduce(DataFrame.union, parts).groupBy("dataset", "name", "value").agg(F.bool_or("new").alias("new"), F.bool_or(~F.col("new")).alias("old"))
    return seen.groupBy("dataset", "name").agg(
        F.try_divide(F.count_if(F.col("new") & F.col("old")), F.count_if("old")).alias("value_coverage"),
        F.count_if(~F.col("old")).alias("unknown_values"),
    )


def profile_drift(spark: SparkSession, tables_dir: str, n: int = ROWS, seed: int = SEED) -> DataFrame:
    """Generate ``n`` rows of each dataset and compare them with their source, column by column.

    Null rates should be close, means as far apart as clamping moves them, and every generated
    value of a categorical or text column known from the source. ``value_coverage`` is the share
    of the source's values that occur among the generated ones.
    """

    def compare(dataset: str):
        source = read_table(spark, tables_dir, dataset)
        profile = profile_rows(profile_table(source, dataset, FOR_GENERATION))
        generated = synth_table(spark, profile, n, seed, dataset)
        old, new = null_rates_and_means(source), null_rates_and_means(generated)
        rows = []
        for p in profile:
            means = (old[p["name"]][1], new[p["name"]][1]) if p["type"] == "numeric" else (None, None)
            rows.append((dataset, p["name"], p["type"], old[p["name"]][0], new[p["name"]][0], *means))
        return rows, (source, generated, [p["name"] for p in profile if p["type"] in ("categorical", "text")])

    done = dict(zip(DATASETS, map_concurrently(compare, DATASETS)))
    figures = spark.createDataFrame([row for rows, _ in done.values() for row in rows], SCHEMA)
    values = shared_values({d: side for d, (_, side) in done.items() if side[2]})
    return figures.join(values, ["dataset", "name"], "left")
