"""Structured Streaming over landing folders of daily batch files.

Both jobs read Parquet files as they land, with a declared schema (streams never infer),
and keep their progress in a checkpoint folder: a restarted job resumes from the last
committed micro-batch, reads each landed file once (a file landing again under the same
name is not read again), and never counts a batch twice.  ``available_now`` processes
everything landed so far and stops, which suits scheduled runs; without it the query
keeps running and picks up files as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabloom.functions.dates import wallclock

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
        T.StructField("order_approved_at", T.TimestampNTZType()),
        T.StructField("order_delivered_carrier_date", T.TimestampNTZType()),
        T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
        T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
        T.StructField("batch_date", T.DateType()),
    ]
)


def landing_stream(spark: SparkSession, landing: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of a landing folder as they arrive, each read once however old it is.

    Spark would forget files that are a week older than the newest one, and so skip late
    ones and read repeated ones twice. The list of files seen therefore grows with the
    folder; it lives in the checkpoint, compacted by Spark.
    """
    reader = spark.readStream.format("parquet").schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    schema: T.StructType = ORDERS_SCHEMA,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every landed row to a Parquet table exactly once per landing.

    The file sink commits each micro-batch in its own log, so readers of ``table`` see
    only committed batches and a replayed batch is not written twice.  Late rows are
    appended like any other; nothing is dropped.
    """
    stream = landing_stream(spark, landing, schema, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(table)


def temporal_state(stream: DataFrame, date_col: str, dtype: T.DataType, batch_col: str = "batch_date") -> DataFrame:
    """Running per-batch aggregate: rows and first and last calendar date."""
    d = F.to_date(wallclock(F.col(date_col), dtype))
    return (
        stream.where(F.col(batch_col).isNotNull())
        .groupBy(batch_col)
        .agg(F.count(F.lit(1)).alias("rows"), F.min(d).alias("first_date"), F.max(d).alias("last_date"))
    )


def finish_temporal(state: DataFrame, batch_col: str = "batch_date") -> DataFrame:
    """Turn the running aggregate into check rows: span and pass/fail per batch."""
    return state.select(
        F.col(batch_col).alias("batch_date"),
        F.col("rows").cast("bigint"),
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").cast("int").alias("span_days"),
        F.when(F.col("first_date").isNotNull(), F.col("first_date") == F.col(batch_col)).alias("passed"),
    )


def start_temporal_check(
    spark: SparkSession,
    landing: str,
    result: str,
    checkpoint: str,
    schema: T.StructType = ORDERS_SCHEMA,
    date_col: str = "order_purchase_timestamp",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the per-batch temporal check while files land.

    The aggregate state (one row per batch date, so it grows with days, not rows) lives in
    the checkpoint; each micro-batch rewrites the complete, small result table, which is
    idempotent, so a replay after a restart leaves the same result.
    """
    stream = landing_stream(spark, landing, schema, max_files_per_trigger)
    state = temporal_state(stream, date_col, schema[date_col].dataType)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        # a shuffle, since coalescing would work out all partitions of the state in the memory of one task
        finish_temporal(batch).repartition(1).write.mode("overwrite").parquet(result)

    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now).start()
