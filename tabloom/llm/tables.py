"""Reading corpus tables, and writing intermediate ones where every executor can read them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of a documents table. A null text is empty; rows without a doc_id are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).where(
        "doc_id is not null"
    )


def told_apart(docs: DataFrame) -> DataFrame:
    """(doc_id, text, version) as ``texts`` gives them; rows of one doc_id differ in version if they do in text.

    The version is 0 throughout when no doc_id has two texts, so that it costs next to nothing to carry along.
    """
    docs = texts(docs)
    version = F.hash("text")
    clashes = docs.groupBy("doc_id").agg(F.min(version).alias("least"), F.max(version).alias("most")).where("least <> most")
    return docs.withColumn("version", F.lit(0) if clashes.isEmpty() else version)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with the value worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables: the one in ``spark.checkpoint.dir``.

    Only a session that runs in a single process may do without that setting; it gets a
    temporary folder, which it keeps.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder is None:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def written(df: DataFrame) -> DataFrame:
    """The table, computed once and read back from the shared folder.

    Later steps neither repeat the work nor depend on shuffle files of lost executors. The
    files stay until the owner of the shared folder clears it.
    """
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
