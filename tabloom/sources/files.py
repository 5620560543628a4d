"""Small file-system helpers on the cluster's file system (local, HDFS or object store).

They go through Hadoop's FileSystem API, as Spark itself does, so the same code works on
a laptop and on a cluster.  Deletion is only ever applied to paths the caller created in
the same run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when a Parquet output folder holds a committed result."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (for example a write that failed half-way)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def make_dirs(spark: SparkSession, folder: str) -> None:
    fs, p = _fs(spark, folder)
    fs.mkdirs(p)


def line_end(spark: SparkSession, path: str) -> str:
    """What ends the first line of a file; empty for a folder and for a file of one line without an end."""
    fs, p = _fs(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return ""
    jvm = spark.sparkContext._jvm
    stream, line = fs.open(p), jvm.org.apache.hadoop.io.Text()
    try:
        taken = jvm.org.apache.hadoop.util.LineReader(stream).readLine(line)
        stream.seek(line.getLength())
        return "".join(chr(stream.read()) for _ in range(taken - line.getLength()))
    finally:
        stream.close()
