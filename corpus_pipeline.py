"""From raw documents to packed training batches, in five stages.

Each stage takes (spark, docs, folder) and returns a table, which is written and read again as
the next one's documents. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import contamination, jaccard, lines, outliers, packing, tables


def keep_sound(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the quality rules reject."""
    return docs.join(outliers.judge(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier document or line has; a document left without text goes."""
    same = F.col("doc.doc_id") == F.col("gone.doc_id")
    joined = docs.alias("doc").join(lines.removed_lines(docs).alias("gone"), same, "left")
    # a struct keeps the documents' own columns apart, whatever their names
    left = joined.select(F.struct("doc.*").alias("doc"), F.when(F.col("gone.removed").isNotNull(), lines.rest(F.col("doc.text"), F.col("gone.removed"))).alias("rest"))
    left = left.where(F.col("rest").isNull() | (F.btrim("rest", F.lit(lines.BLANK)) != ""))
    new = {"text": F.coalesce("rest", "doc.text"), "n_chars": F.coalesce(F.length("rest"), "doc.n_chars")}
    return left.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of rows that repeat it."""
    kept = tables.written(jaccard.near_copies(docs).where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("copies")))
    chosen = lambda condition: docs.join(kept.where(condition).select("doc_id"), "doc_id", "left_semi")
    return chosen("copies = 1").union(chosen("copies > 1").dropDuplicates(["doc_id", "text"]))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that hold a benchmark item."""
    found = contamination.leaks(docs, tables.read(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents into padded batches, each sequence with its text as the stages before left it."""
    return packing.pack(packing.texts_in_segments(docs))


STAGES = [
    ("quality rules", keep_sound),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in a folder."""
    docs = tables.read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = tables.written(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
