"""Continuous blocking capture and blocking episodes.

Capture.  Thread rows are grouped per snapshot in an append-mode streaming
aggregation, which releases a snapshot only when the watermark has passed
it, i.e. when it has arrived whole.  Each micro-batch of whole snapshots
runs the batch capture and is appended idempotently to the history, so a
replayed micro-batch or a restarted job adds no key twice.  A snapshot's
group is bounded by one server's sessions at one instant.

Episodes.  One aggregation counts the blocked sessions of each snapshot and a
second one, chained to it, joins snapshots into session windows.  Both release
their rows when the watermark has passed them, and the state is one row per
snapshot and one per open episode.

Alerts.  :func:`start_point_alerts` writes the final count of every snapshot;
:func:`start_early_alerts` does not wait for the snapshot to be complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dbtrail.operators.blocking import EPISODE_GAP_SECONDS, blocking_capture
from dbtrail.operators.common import S, is_blocked, whole_seconds
from dbtrail.sources.sinks import append_history
from dbtrail.streaming.common import (
    DEFAULT_WATERMARK,
    EVENT_TIME,
    or_heartbeat,
    read_stream,
    watermarked,
    with_trigger,
)

CAPTURE_KEY = [*S, "session_id"]


def whole_snapshots(rows: DataFrame, delay: str = DEFAULT_WATERMARK) -> DataFrame:
    """Thread rows re-emitted once their snapshot is complete."""
    rows = watermarked(rows, delay)
    cols = [c for c in rows.columns if c != EVENT_TIME]
    grouped = rows.groupBy("server", "snapshot_ts", EVENT_TIME).agg(
        F.collect_list(F.struct(*[c for c in cols if c not in S])).alias("_rows")
    )
    return grouped.select("server", "snapshot_ts", F.explode("_rows").alias("_r")).select(
        "server", "snapshot_ts", "_r.*"
    )


def start_blocking_capture(
    spark: SparkSession,
    source: str,
    sql_text: DataFrame,
    database_catalog: DataFrame,
    history: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Run the blocking capture on each snapshot as it arrives whole and
    append the rows to the blocking history at ``history``."""
    snaps = whole_snapshots(read_stream(spark, source, "processes", max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                rows = blocking_capture(batch, sql_text, database_catalog)
                append_history(batch.sparkSession, rows, history, CAPTURE_KEY)
        finally:
            batch.unpersist()

    writer = snaps.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return with_trigger(writer, trigger).start()


def blocked_snapshots(rows: DataFrame, delay: str = DEFAULT_WATERMARK) -> DataFrame:
    """(server, snapshot_ts, event time, blocked_sessions) of recorded snapshots with blocked sessions."""
    rows = rows.filter(or_heartbeat(is_blocked(F.col("session_id"), F.col("blocker_session_id"))))
    counted = watermarked(rows, delay).groupBy("server", "snapshot_ts", EVENT_TIME)
    return counted.agg(F.size(F.collect_set("session_id")).alias("blocked_sessions"))


def episode_stream(rows: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS, delay: str = DEFAULT_WATERMARK) -> DataFrame:
    """What :func:`dbtrail.operators.blocking.blocking_episodes` returns, as a stream."""
    window = F.session_window(EVENT_TIME, f"{gap_seconds} seconds")
    found = blocked_snapshots(rows, delay).groupBy("server", window).agg(
        F.min("snapshot_ts").alias("block_start_time"), F.max("snapshot_ts").alias("block_end_time"),
        F.max("blocked_sessions").alias("sessions_blocked"),
    )
    return found.select(
        "server", "block_start_time", "block_end_time", "sessions_blocked",
        whole_seconds(F.col("block_start_time"), F.col("block_end_time")).alias("time_blocked_secs"),
    )


def point_alert_stream(rows: DataFrame, point: int = 20, delay: str = DEFAULT_WATERMARK) -> DataFrame:
    """Every snapshot with blocked sessions, once it is complete: how many
    there are, and whether they are ``point`` or more."""
    return blocked_snapshots(rows, delay).select(*S, "blocked_sessions", (F.col("blocked_sessions") >= point).alias("point_alert"))


def start_point_alerts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    point: int = 20,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write the point alert of every recorded snapshot as history files arrive."""
    out = point_alert_stream(read_stream(spark, source, "blocking_history", max_files_per_trigger), point)
    writer = out.writeStream.outputMode("append").format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def start_early_alerts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    point: int = 20,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Flag a snapshot in the very micro-batch in which its blocked sessions
    reach ``point``, before it is known to be complete.  A snapshot is
    appended to the history at ``sink`` once."""
    counted = blocked_snapshots(read_stream(spark, source, "blocking_history", max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_history(batch.sparkSession, batch.filter(F.col("blocked_sessions") >= point).drop(EVENT_TIME), sink, list(S))

    writer = counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return with_trigger(writer, trigger).start()


def start_blocking_episodes(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write every blocking episode, once it has ended, as history files arrive."""
    out = episode_stream(read_stream(spark, source, "blocking_history", max_files_per_trigger))
    writer = out.writeStream.outputMode("append").format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
