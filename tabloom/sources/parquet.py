"""Parquet scans and sinks: whole tables, file patterns, daily batches and compaction.

All writes are Snappy Parquet.  Daily outputs are Hive-style ``batch_date=`` partitions
written with dynamic partition overwrite, so rewriting one day replaces exactly that day
and a job that dies before its commit leaves the earlier content untouched.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)

MIB = 1024.0 * 1024.0


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named table of a folder of ``NAME.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_parquet(spark: SparkSession, pattern: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Every Parquet file matching a path or glob, as one table, optionally projected.

    A pattern that matches nothing is an error, never an empty table.  The projection is
    applied lazily, so only the named columns are read from the files.
    """
    try:
        df = spark.read.parquet(pattern)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no Parquet file matches {pattern!r}") from exc
    return df.select(*columns) if columns else df


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Snappy Parquet, replacing whatever the path held."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_daily_batch(df: DataFrame, root: str, *batch_cols: str) -> None:
    """Write rows under their ``batch_date`` partitions, or those of other columns, replacing only the ones present.

    Rows are rebalanced on the batch columns first, so each date lands in a few
    right-sized files instead of one small file per input partition.
    """
    batch_cols = batch_cols or ("batch_date",)
    (
        df.hint("rebalance", *batch_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*batch_cols)
        .parquet(root)
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Bag union of same-schema batches, lined up by column name."""
    batches = list(batches)
    if not batches:
        raise ValueError("no batches to union")
    return reduce(lambda a, b: a.unionByName(b), batches)


def read_batches(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Stack many same-schema Parquet batch tables in one scan instead of one plan branch
    per table. Columns are matched by name; one that only some batches have is kept, and
    null in the others."""
    if not paths:
        raise ValueError("no batches to read")
    return spark.read.option("mergeSchema", True).parquet(*paths)


def batch_row_counts(df: DataFrame, batch_col: str = "batch_date") -> DataFrame:
    return df.groupBy(batch_col).agg(F.count(F.lit(1)).alias("rows"))


def compact_batches(spark: SparkSession, source: str, target: str, batch_col: str = "batch_date") -> DataFrame:
    """Merge a partitioned dataset's small files into few large ones at a new location.

    The data is rebalanced on the batch column (AQE merges small dates into one task and
    splits a hot date across several), then written partitioned by that column, so every
    date keeps its own folder.  The result is checked date by date against the source
    before it is returned; the caller removes the small inputs only after that.
    """
    src = spark.read.parquet(source)
    write_daily_batch(src, target, batch_col)
    out = spark.read.parquet(target)
    mismatched = (
        batch_row_counts(src, batch_col).alias("s")
        .join(batch_row_counts(out, batch_col).alias("t"), batch_col, "full_outer")
        .filter(~F.col("s.rows").eqNullSafe(F.col("t.rows")))
    )
    if not mismatched.isEmpty():
        raise RuntimeError(f"compacted output at {target} does not match {source}")
    return out


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Files matching a glob as (path, size) rows; the listing runs on the cluster and the
    file contents are never read."""
    return (
        spark.read.format("binaryFile").load(pattern)
        .select(F.col("path"), F.col("length").alias("size"))
    )


def _plain_path(col):
    return F.regexp_replace(col, "^file:/+", "/")


def zone_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Every table of an output zone: each sub-folder (or ``NAME.parquet`` entry) of
    ``root``, by name; hidden and underscore entries are skipped, as Spark skips them."""
    from tabloom.sources.files import list_names

    out = {}
    for name in list_names(spark, root):
        if name.startswith((".", "_")):
            continue
        out[name[: -len(".parquet")] if name.endswith(".parquet") else name] = f"{root.rstrip('/')}/{name}"
    return out


def file_inventory(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows, columns and MiB per Parquet data file of the given tables, plus a total row.

    ``tables`` maps a table name to its folder.  The listing keeps files with zero rows,
    which a scan alone would never see; the total row has a null path and column count.
    Columns are those in the file; the ones that its folders spell out aren't counted.
    """
    per_file = []
    for name, folder in tables.items():
        # both sides name a file in the same encoding, whatever characters its path has
        listing = (
            spark.read.format("binaryFile").load(folder)
            .select(F.col("_metadata.file_path").alias("uri"), "path", F.col("length").alias("size"))
            .filter(F.col("path").endswith(".parquet"))
        )
        data = spark.read.parquet(folder)
        counts = data.groupBy(F.col("_metadata.file_path").alias("uri")).agg(F.count(F.lit(1)).alias("rows"))
        stored = sum((F.when(F.col("path").contains(f"/{c}="), 0).otherwise(1) for c in data.columns), F.lit(0))
        per_file.append(
            listing.join(counts, "uri", "left")
            .select(
                _plain_path(F.col("path")).alias("file_path"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                stored.cast("int").alias("columns"),
                (F.col("size") / F.lit(MIB)).alias("size_mib"),
            )
        )
    files = union_batches(per_file)
    return files.rollup("file_path").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.when(F.grouping("file_path") == 0, F.first("columns")).cast("int").alias("columns"),
        F.sum("size_mib").alias("size_mib"),
    )
