"""Session-activity jobs over a telemetry folder: (spark, root) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbtrail.operators import activity as ops
from dbtrail.sources.telemetry import read_table, read_telemetry

# Default range of the typed scan: two days of the collection week.
RANGE_START = "2026-03-03 00:00:00"
RANGE_END = "2026-03-05 00:00:00"


def _p(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "processes")


def collapse_threads(spark: SparkSession, root: str) -> DataFrame:
    """One row per request and distinct (wait type, resource, blocker)."""
    return ops.collapse_threads(_p(spark, root))


def request_top_wait(spark: SparkSession, root: str) -> DataFrame:
    """One representative wait and blocker per request."""
    return ops.request_top_wait(_p(spark, root))


def session_filter(spark: SparkSession, root: str) -> DataFrame:
    """User sessions for the activity report."""
    return ops.session_filter(_p(spark, root))


def include_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Selected sessions plus every session blocking them, transitively."""
    return ops.include_blockers(_p(spark, root))


def request_deltas(spark: SparkSession, root: str) -> DataFrame:
    """CPU, I/O and memory change of each session since the server's previous snapshot;
    NULL when the session is not the same one (id and login time) or a counter went
    down."""
    return ops.request_deltas(_p(spark, root))


def statement_text(spark: SparkSession, root: str) -> DataFrame:
    """The statement each active session runs, cut from its batch text."""
    return ops.statement_text(_p(spark, root), read_table(spark, root, "sql_text"))


def wait_labels(spark: SparkSession, root: str) -> DataFrame:
    """``(Nms)TYPE`` plus a suffix naming the page and its class, the parallel node, or
    nothing, for every waiting thread."""
    return ops.wait_labels(_p(spark, root), read_table(spark, root, "database_catalog"))


def historical_avg_runtime(spark: SparkSession, root: str) -> DataFrame:
    """Mean past runtime (whole ms) of the statement each session runs, from the latest
    cached statistics of the same statement."""
    return ops.historical_avg_runtime(_p(spark, root), read_table(spark, root, "query_stats"))


def running_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests of running user sessions: threads, elapsed seconds, statement and
    waited-on resources, long parallel work first and WAITFOR last."""
    return ops.running_requests(_p(spark, root), read_table(spark, root, "sql_text"))


def agent_job_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions run by scheduled agent jobs, with job id, step and name."""
    return ops.agent_job_sessions(_p(spark, root), read_table(spark, root, "jobs"))


def tempdb_contention(spark: SparkSession, root: str) -> DataFrame:
    """Page-latch waits on tempdb pages, classed PFS, GAM, SGAM or Other."""
    return ops.tempdb_contention(_p(spark, root))


def lock_wait_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of lock waits per server."""
    return ops.lock_wait_quantiles(_p(spark, root))


def telemetry_range_scan(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Typed thread snapshots of ``start <= snapshot_ts < end`` with blank
    padding trimmed and status lower-cased, as the later jobs expect."""
    return read_telemetry(spark, root, "processes", start, end, clean=True)
