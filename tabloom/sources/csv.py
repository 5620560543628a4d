"""CSV landing zone: headered CSV in, Snappy Parquet out.

CSV values may hold commas, doubled quotes and line breaks inside quotes.  Many tasks share
a file even so: its records are found first and then parsed one by one.  ``multiline=False``
saves that step for files known to be single-line.
"""

from __future__ import annotations

import logging
import posixpath
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.functions.dates import parse_wallclock_text
from tabloom.concurrency import map_concurrently
from tabloom.sources.files import exists, line_end, list_names, remove_own_output
from tabloom.sources.parquet import MIB, list_files, write_parquet
from tabloom.sources.records import csv_records

log = logging.getLogger(__name__)


def _reader(spark: SparkSession, multiline: bool, mode: str):
    return (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", mode)
    )


def _read(spark: SparkSession, path: str, schema: T.StructType | None, multiline: bool, mode: str) -> DataFrame:
    """The rows of a CSV file, with inferred types if there is no schema.

    Spark's own reader gives a file with line breaks in its fields to one task. It is left to
    read folders, patterns and files whose lines end in a bare carriage return.
    """
    reader = _reader(spark, multiline, mode)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    end = line_end(spark, path) if multiline and not re.search(r"[,*?{}\[\]\\]", path) else ""
    if not end.endswith("\n"):
        return reader.csv(path)
    records = csv_records(spark, path, end)
    reader = reader.option("lineSep", "\n")
    if schema:
        return reader.option("header", False).csv(records)
    names = _reader(spark, multiline, mode).csv(path).columns
    # Spark drops each record that equals the header, so a header that no record equals stands in for it
    header = ",".join(f"{uuid.uuid4().hex}-{i}" for i in range(len(names)))
    return reader.csv(spark.sparkContext.parallelize([header], 1).union(records)).toDF(*names)


def _zoned_to_wallclock(df: DataFrame) -> DataFrame:
    """Inferred zoned timestamps become ``timestamp_ntz`` with the same wall-clock value."""
    cols = [
        F.col(f.name).cast("timestamp_ntz").alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multiline: bool = True,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read headered CSV, inferring types or applying a declared schema.

    With a declared schema, date and timestamp fields are read as text and parsed as
    wall-clock values, so ISO text with 'T' and 'Z' is accepted and junk such as 'n/a'
    or an impossible date becomes null without dropping its row. A row with more fields than
    the header is an error, since the other modes would cut it.
    """
    if schema is None:
        return _zoned_to_wallclock(_read(spark, path, None, multiline, mode))
    as_text = T.StructType(
        [
            T.StructField(f.name, T.StringType(), True)
            if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
            else T.StructField(f.name, f.dataType, True)
            for f in schema.fields
        ]
    )
    raw = _read(spark, path, as_text, multiline, mode)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = parse_wallclock_text(c).cast(f.dataType)
        elif isinstance(f.dataType, T.DateType):
            c = F.to_date(parse_wallclock_text(c)).alias(f.name)
            c = F.coalesce(c, F.trim(F.col(f.name)).try_cast("date"))
        cols.append(c.alias(f.name))
    return raw.select(*cols)


@dataclass(frozen=True)
class IngestOutcome:
    table: str
    status: str
    rows: int | None
    columns: int | None
    error: str | None = None


INGEST_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
    ]
)


def top_level_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly inside a folder (sub-folders are ignored); a folder that isn't there is an error."""
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    return [f"{folder.rstrip('/')}/{name}" for name in list_names(spark, folder) if name.endswith(".csv")]


def convert_csv_file(
    spark: SparkSession, csv_path: str, parquet_path: str, schema: T.StructType | None = None, multiline: bool = True
) -> IngestOutcome:
    """Convert one CSV file into one Parquet table; a malformed file is reported, not raised.

    With a schema the file is parsed once, else once more to infer one. Without ``multiline``, for
    files whose fields hold no line breaks, many tasks share a file.

    The file is converted beside the table first and replaces it only when all of it could be
    read, so a bad file leaves the table of the last good one as it was.
    """
    table = posixpath.splitext(posixpath.basename(csv_path))[0]
    new = f"{posixpath.dirname(parquet_path)}/_new-{table}-{uuid.uuid4().hex}"
    try:
        write_parquet(scan_csv(spark, csv_path, schema, multiline), new)
        write_parquet(spark.read.parquet(new), parquet_path)
        written = spark.read.parquet(parquet_path)
        rows = written.count()
        size = list_files(spark, parquet_path).agg(F.sum("size")).first()[0] or 0
        log.info("converted %s: %d rows, %d columns, %.3f MiB", table, rows, len(written.columns), size / MIB)
        return IngestOutcome(table, "ok", rows, len(written.columns))
    except Exception as exc:
        log.error("failed to convert %s: %s", table, exc)
        return IngestOutcome(table, "failed", None, None, str(exc))
    finally:
        remove_own_output(spark, new)


def ingest_directory(
    spark: SparkSession, landing: str, target: str, schemas: Mapping[str, T.StructType] | None = None, one_line: Collection[str] = ()
) -> DataFrame:
    """Convert every top-level CSV file of ``landing`` into ``target/STEM.parquet``.

    Each file is its own job, and several files convert at once; a bad file yields a
    'failed' row and the rest continue. ``schemas`` declares the schema of tables by name, and
    ``one_line`` names those without line breaks in fields.
    """
    def convert(path: str) -> IngestOutcome:
        stem = posixpath.splitext(posixpath.basename(path))[0]
        return convert_csv_file(spark, path, f"{target.rstrip('/')}/{stem}.parquet", (schemas or {}).get(stem), stem not in one_line)

    outcomes = map_concurrently(convert, top_level_csv_files(spark, landing))
    return spark.createDataFrame([(o.table, o.status, o.rows, o.columns) for o in outcomes], INGEST_SCHEMA)


def size_reduction(spark: SparkSession, conversions: dict[str, tuple[str, str]]) -> DataFrame:
    """CSV size, Parquet size and percentage saved per converted table.

    ``conversions`` maps a table to ``(csv_path, parquet_folder)``.  Sizes come from a
    distributed file listing; only Parquet data files count on the Parquet side.
    """
    parts = []
    for table, (csv_path, parquet_folder) in conversions.items():
        csv_size = list_files(spark, csv_path).agg(F.sum("size").alias("b"))
        pq_size = list_files(spark, parquet_folder).filter(F.col("path").endswith(".parquet")).agg(F.sum("size").alias("b"))
        parts.append(
            csv_size.select(F.lit(table).alias("table"), F.lit("csv").alias("side"), "b")
            .unionByName(pq_size.select(F.lit(table).alias("table"), F.lit("parquet").alias("side"), "b"))
        )
    sizes = parts[0]
    for p in parts[1:]:
        sizes = sizes.unionByName(p)
    out = sizes.groupBy("table").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "csv", F.col("b"))), F.lit(0)).cast("bigint").alias("csv_bytes"),
        F.coalesce(F.sum(F.when(F.col("side") == "parquet", F.col("b"))), F.lit(0)).cast("bigint").alias("parquet_bytes"),
    )
    return out.select(
        "table",
        "csv_bytes",
        "parquet_bytes",
        (F.col("csv_bytes") / F.lit(MIB)).alias("csv_mib"),
        (F.col("parquet_bytes") / F.lit(MIB)).alias("parquet_mib"),
        F.when(F.col("csv_bytes") == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("csv_bytes") - F.col("parquet_bytes"), F.col("csv_bytes")) * F.lit(100.0))
        .alias("reduction_pct"),
    )
