"""Continuous per-database connection counts in tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dbtrail.operators.connections import SAMPLE_KEY, SYSTEM_DATABASES, connection_capture
from dbtrail.sources.sinks import append_history
from dbtrail.streaming.common import (
    DEFAULT_WATERMARK,
    EVENT_TIME,
    or_heartbeat,
    read_stream,
    to_ntz,
    watermarked,
    with_trigger,
)


def connection_window_counts(rows: DataFrame, every: str = "5 minutes", delay: str = DEFAULT_WATERMARK) -> DataFrame:
    """Distinct connection samples per server, window and user database.

    Repeated samples are dropped with the event time in the key, so the
    de-duplication state is evicted as the watermark passes.  Windows are
    emitted once, when the watermark passes their end (append mode).
    """
    rows = rows.withColumn("database_name", F.lower(F.col("database_name")))
    rows = rows.filter(
        or_heartbeat(F.col("database_name").isNotNull() & ~F.col("database_name").isin(*SYSTEM_DATABASES))
    )
    samples = watermarked(rows, delay).dropDuplicates([*SAMPLE_KEY, "database_name", EVENT_TIME])
    counts = samples.groupBy("server", F.window(EVENT_TIME, every).alias("w"), "database_name").agg(
        F.count(F.lit(1)).alias("connections")
    )
    return counts.select(
        "server", to_ntz(F.col("w.start")).alias("window_start"), "database_name", "connections"
    )


def start_connection_counts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str = "5 minutes",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count connection samples per user database in tumbling windows as
    sample files arrive; append each closed window to a Parquet table."""
    rows = read_stream(spark, source, "connection_history", max_files_per_trigger)
    out = connection_window_counts(rows, every)
    writer = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def start_connection_capture(
    spark: SparkSession,
    source: str,
    database_catalog: DataFrame,
    history: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Capture the connection attributes of every user thread as snapshot
    files arrive and append them to the connection history at ``history``.
    The checkpoint records which files were taken, and the append skips
    sample keys already stored, so a restart neither loses nor repeats
    samples."""
    rows = read_stream(spark, source, "processes", max_files_per_trigger).filter(F.col("server").isNotNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        append_history(batch.sparkSession, connection_capture(batch, database_catalog), history, SAMPLE_KEY)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return with_trigger(writer, trigger).start()
