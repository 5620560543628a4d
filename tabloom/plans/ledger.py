"""The run ledger: an append-only table of generation runs and resets.

Where a day of a dataset stands is a query over the ledger, not mutable state: only the
rows after a dataset's latest reset count, exact repeats (retries) count once, and the
next day to generate is the day after the last generated day, or after the history's
latest date on a first run.  A run row is appended only after its batch is written, so a
crash between the two repeats the same day instead of skipping it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.operators.profile import max_calendar_date
from tabloom.plans.catalog import DatasetSpec

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("synthetic_date", T.DateType()),
        T.StructField("execution_date", T.DateType()),
        T.StructField("executed_at", T.TimestampNTZType()),
        T.StructField("rows_generated", T.LongType()),
        T.StructField("output_path", T.StringType()),
    ]
)

STATUS_SCHEMA = "dataset string, status string, last_synthetic_date date, last_execution_date date, run_count bigint, next_date date, can_generate_today boolean"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def effective_runs(ledger: DataFrame) -> DataFrame:
    """Distinct 'run' rows recorded after each dataset's latest reset."""
    resets = ledger.where(F.col("event") == "reset").groupBy("dataset").agg(F.max("executed_at").alias("_reset_at"))
    return (
        ledger.where(F.col("event") == "run")
        .join(F.broadcast(resets), "dataset", "left")
        .where(F.col("_reset_at").isNull() | (F.col("executed_at") > F.col("_reset_at")))
        .drop("_reset_at")
        .distinct()
    )


def recorded_batches(ledger: DataFrame, dataset: str) -> DataFrame:
    """(folder, batch_date, run) of each batch of a dataset, by its latest entry that names such a place."""
    part = lambda i: F.regexp_extract("output_path", "([^/]+)/batch_date=([^/]+)/run=([^/]+)$", i)
    found = ledger.where((F.col("dataset") == dataset) & F.col("event").isin("run", "merge") & (part(1) != ""))
    found = found.select(part(1).alias("folder"), part(2).cast("date").alias("batch_date"), part(3).alias("run"), "executed_at", "event")
    # at the same time, merging comes after writing
    last = F.max_by("folder", F.struct("executed_at", F.col("event") == "merge"))
    return found.groupBy("batch_date", "run").agg(last.alias("folder"))


def history_max_dates(tables: Mapping[str, DataFrame], specs: Iterable[DatasetSpec]) -> DataFrame:
    """(dataset, history_max_date): latest calendar date of each dated dataset's history."""
    parts = [
        tables[s.name].agg(max_calendar_date(tables[s.name], s.date_column).alias("history_max_date"))
        .select(F.lit(s.name).alias("dataset"), "history_max_date")
        for s in specs
        if s.dated and s.name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _datasets(spark: SparkSession, specs: Iterable[DatasetSpec]) -> DataFrame:
    return spark.createDataFrame([(s.name, s.dated) for s in specs], "dataset string, dated boolean")


def next_batch_dates(spark: SparkSession, ledger: DataFrame, history_max: DataFrame, specs: Iterable[DatasetSpec]) -> DataFrame:
    """(dataset, last_synthetic_date, history_max_date, next_date) per dataset."""
    specs = list(specs)
    last = effective_runs(ledger).groupBy("dataset").agg(F.max("synthetic_date").alias("last_synthetic_date"))
    return (
        _datasets(spark, specs)
        .join(last, "dataset", "left")
        .join(history_max, "dataset", "left")
        .select(
            "dataset",
            "last_synthetic_date",
            "history_max_date",
            F.when(F.col("dated"), F.date_add(F.coalesce("last_synthetic_date", "history_max_date"), 1)).alias("next_date"),
        )
    )


def dataset_status(
    spark: SparkSession, ledger: DataFrame, history_max: DataFrame, specs: Iterable[DatasetSpec], today: dt.date
) -> DataFrame:
    """Per dataset: ever generated, last dates, distinct run count, next date, and whether
    it may run today (never run, or last run before today)."""
    specs = list(specs)
    runs = effective_runs(ledger).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.max("synthetic_date").alias("last_synthetic_date"),
        F.max("execution_date").alias("last_execution_date"),
    )
    nxt = next_batch_dates(spark, ledger, history_max, specs).select("dataset", "next_date")
    run_count = F.coalesce(F.col("run_count"), F.lit(0)).cast("bigint")
    return (
        _datasets(spark, specs)
        .join(runs, "dataset", "left")
        .join(nxt, "dataset", "left")
        .select(
            "dataset",
            F.when(run_count == 0, F.lit("never_generated")).otherwise(F.lit("active")).alias("status"),
            "last_synthetic_date",
            "last_execution_date",
            run_count.alias("run_count"),
            "next_date",
            ((run_count == 0) | (F.col("last_execution_date") < F.lit(today))).alias("can_generate_today"),
        )
    )


def status_of(
    spark: SparkSession, ledger: DataFrame, history: DataFrame | None, spec: DatasetSpec, today: dt.date
) -> dict:
    """The status row of one dataset as a dict (one small row to the driver)."""
    hist = (
        history_max_dates({spec.name: history}, [spec])
        if spec.dated and history is not None
        else spark.createDataFrame([], "dataset string, history_max_date date")
    )
    return dataset_status(spark, ledger, hist, [spec], today).first().asDict()


def append_ledger_rows(spark: SparkSession, ledger_path: str, rows: list[tuple]) -> None:
    """Append rows in ``LEDGER_SCHEMA`` order to the ledger table."""
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").option("compression", "snappy").parquet(ledger_path)


def record_run(
    spark: SparkSession,
    ledger_path: str,
    dataset: str,
    synthetic_date: dt.date | None,
    executed_at: dt.datetime,
    rows_generated: int,
    output_path: str,
) -> None:
    """Append one 'run' row; call only after the batch it describes is written."""
    append_ledger_rows(
        spark, ledger_path,
        [(dataset, "run", synthetic_date, executed_at.date(), executed_at, int(rows_generated), output_path)],
    )


def record_reset(spark: SparkSession, ledger_path: str, dataset: str, executed_at: dt.datetime) -> None:
    """Append a 'reset' row: earlier rows stay, but stop counting for the dataset."""
    append_ledger_rows(spark, ledger_path, [(dataset, "reset", None, executed_at.date(), executed_at, None, None)])
