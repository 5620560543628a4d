"""Splitting landed history into consistent tables and a quarantine."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabloom.plans.catalog import by_level
from tabloom.plans.checks import REFERENCES
from tabloom.sources.files import remove_own_output

OUTCOMES = ("kept", "orphan", "duplicate")
# What must identify the rows of each table. Parents come before their children.
KEYS = {
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
}


def mark_orphans(rows: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``orphan``: whether a foreign key of the row is none of its parent's keys.

    ``references`` maps foreign keys to tables of one column. Keys compare exactly, null equal
    to null. Each parent adds one left join with its distinct keys.
    """
    orphan = F.lit(False)
    for i, (fk, parents) in enumerate(references.items()):
        keys = parents.select(F.col(parents.columns[0]).alias(f"_key{i}")).distinct().withColumn(f"_known{i}", F.lit(True))
        rows = rows.join(keys, F.col(fk).eqNullSafe(F.col(f"_key{i}")), "left").drop(f"_key{i}")
        orphan = orphan | F.col(f"_known{i}").isNull()
    return rows.withColumn("orphan", orphan).drop(*(f"_known{i}" for i in range(len(references))))


def one_of_each(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``first``: true for exactly one of the rows that share a key, the first in the given order.

    The first of each input partition are found before those of all, so that a key with
    very many rows is never ranked in one task. ``rows`` must be stored, as partitions count.
    """
    nth = lambda *by: F.row_number().over(Window.partitionBy(*keys, *by).orderBy(*order))
    ranked = rows.withColumn("_part", F.spark_partition_id()).withColumn("_nth", nth("_part"))
    firsts = ranked.where("_nth = 1").withColumn("_nth", nth())
    return firsts.union(ranked.where("_nth > 1")).withColumn("first", F.col("_nth") == 1).drop("_part", "_nth")


def split_table(spark: SparkSession, rows: DataFrame, references: Mapping[str, DataFrame], keys: Sequence[str], target: str, scratch: str) -> DataFrame:
    """Write every row of a table under its outcome: kept, orphan or duplicate.

    Of rows that share a key, the one of the latest batch is kept if the table has batches.
    Returns the table as written, with the outcome as its last column.
    """
    mark_orphans(rows, references).write.parquet(scratch)
    marked = spark.read.parquet(scratch)
    rest = [F.xxhash64(*rows.columns)]
    order = [F.col("batch_date").desc_nulls_last(), *rest] if "batch_date" in rows.columns else rest
    judged = one_of_each(marked.where("not orphan"), keys, order).withColumn("outcome", F.when(F.col("first"), "kept").otherwise("duplicate")).drop("first")
    lost = marked.where("orphan").withColumn("outcome", F.lit("orphan"))
    judged.union(lost).drop("orphan").write.partitionBy("outcome").option("compression", "snappy").parquet(target)
    remove_own_output(spark, scratch)
    return spark.read.schema(rows.withColumn("outcome", F.lit("")).schema).parquet(target)


def repair_history(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Split all tables so that every uniqueness and reference check passes on what is kept.

    Tables go parents first, and children are held against the parents' kept rows only: the
    children of a quarantined order are orphans too. The rows of table t lie in
    ``<target>/t/outcome=kept``, unchanged, and under ``outcome=orphan`` and ``outcome=duplicate``.
    Returns (dataset, outcome, rows), with a row for every outcome. Repairing the kept rows
    again quarantines nothing.
    """
    split: dict[str, DataFrame] = {}
    for name in by_level(KEYS):
        kept = lambda parent, pk: split[parent].where("outcome = 'kept'").select(pk)
        references = {fk: kept(parent, pk) for child, fk, parent, pk in REFERENCES if child == name}
        split[name] = split_table(spark, tables[name], references, KEYS[name], f"{target}/{name}", f"{target}/_marked/{name}")
    parts = []
    for name, rows in split.items():
        counts = [F.struct(F.lit(o).alias("outcome"), F.count_if(F.col("outcome") == o).alias("rows")) for o in OUTCOMES]
        parts.append(rows.agg(F.array(*counts).alias("counts")).select(F.lit(name).alias("dataset"), F.inline("counts")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
