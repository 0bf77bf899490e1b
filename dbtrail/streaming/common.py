"""Shared pieces of the continuous jobs.

Event time.  Telemetry timestamps are ``timestamp_ntz`` in UTC, while
Structured Streaming watermarks need a zoned ``timestamp``.  ``_et`` is the
same instant built from epoch microseconds, so it does not depend on the
session time zone.

Heartbeats.  A collector may write rows whose ``server`` is NULL and whose
``snapshot_ts`` is its current time.  They carry no data; they only move
event time forward so that the last windows and snapshots of a quiet fleet
are closed.  They are dropped after the watermark (by a predicate on the
event-time column, which the optimizer cannot push below the watermark).
Any other filter of a stream must be applied before the watermark with
:func:`or_heartbeat`; a filter placed after it would be pushed below the
watermark and remove the heartbeats before they move event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dbtrail.sources.schemas import SCHEMAS

EVENT_TIME = "_et"
DEFAULT_WATERMARK = "10 minutes"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts)


def event_time(ts: Column) -> Column:
    """Zoned timestamp of the same UTC instant as a ``timestamp_ntz``."""
    return F.timestamp_micros(epoch_micros(ts))


def from_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, _epoch_ntz())


def to_ntz(et: Column) -> Column:
    """Back from a zoned event time to ``timestamp_ntz`` (UTC)."""
    return from_micros(F.unix_micros(et))


def read_stream(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """File stream of one telemetry table with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def watermarked(rows: DataFrame, delay: str = DEFAULT_WATERMARK) -> DataFrame:
    """Add the event time, set the watermark, then drop heartbeat rows."""
    rows = rows.withColumn(EVENT_TIME, event_time(F.col("snapshot_ts"))).withWatermark(EVENT_TIME, delay)
    return rows.filter(F.col("server").isNotNull() | F.col(EVENT_TIME).isNull())


def or_heartbeat(cond: Column) -> Column:
    """A row filter that lets heartbeat rows through."""
    return F.col("server").isNull() | F.coalesce(cond, F.lit(False))


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """``trigger`` as keyword arguments of ``DataStreamWriter.trigger``;
    default: process what is available now, then stop."""
    return writer.trigger(**(trigger or {"availableNow": True}))
