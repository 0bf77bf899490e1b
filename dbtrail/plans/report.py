"""Activity-report, lock and troubleshooting jobs over a telemetry folder:
(spark, root) -> DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbtrail.functions.text import norm_status
from dbtrail.operators import activity, blocking, events, locks, operations, query_stats, report, tasks, transactions, waits
from dbtrail.operators.common import S, distinct_by_snapshot
from dbtrail.sources.telemetry import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def enrich_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per session with its request (awake sessions only), start time and
    elapsed time by fallback (last batch, then login), and metrics."""
    return report.enrich_requests(_t(spark, root, "processes"), _t(spark, root, "database_catalog"))


def task_wait_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per request: its tasks with their I/O, context switches and CPU, and a summary of
    their waits as ``(Nx: min/avg/maxms)WAIT``, lock waits first."""
    return report.task_wait_summary(_t(spark, root, "tasks"), _t(spark, root, "database_catalog"))


def activity_formatting(spark: SparkSession, root: str, mode: int = 1) -> DataFrame:
    """One row per session with its request (awake sessions only), start time and
    elapsed time by fallback (last batch, then login), and metrics."""
    enriched = report.enrich_requests(_t(spark, root, "processes"), _t(spark, root, "database_catalog"))
    return report.format_activity(enriched.drop("sql_handle", "stmt_start", "stmt_end", "cmd"), mode)


def activity_report(spark: SparkSession, root: str, **options) -> DataFrame:
    """Whole activity snapshot: one row per selected session with its wait, blocker,
    statement, blocking count and resources; filtered, sorted and formatted by the
    switches."""
    return report.activity_report(
        _t(spark, root, "processes"),
        _t(spark, root, "sql_text"),
        _t(spark, root, "database_catalog"),
        _t(spark, root, "query_stats"),
        **{"get_avg_time": True, **options},
    )


def open_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Begun transactions per session and database with their age in minutes, oldest first."""
    return transactions.open_transactions(_t(spark, root, "locks"), _t(spark, root, "database_catalog"))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    """Every session's request, and the transaction that lock rows show it in."""
    request = [*S, "session_id", "request_id"]
    named = _t(spark, root, "locks").filter("transaction_id IS NOT NULL").select(*request, "transaction_id")
    main = _t(spark, root, "processes").filter("ecid = 0").select(*request, F.lit(None).cast("long").alias("transaction_id"))
    return named.unionByName(main).distinct()


def transaction_log_usage(spark: SparkSession, root: str) -> DataFrame:
    """Log records and bytes written by each request's open transactions, listed per database."""
    return transactions.transaction_log_usage(_t(spark, root, "locks"), _requests(spark, root), _t(spark, root, "database_catalog"))


def transaction_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every open transaction with its age, log, held locks and the sessions it blocks, to
    decide which to end."""
    return transactions.transaction_impact(_t(spark, root, "locks"), _t(spark, root, "processes"))


def tempdb_usage(spark: SparkSession, root: str) -> DataFrame:
    """Tempdb pages of every request, from its tasks.  The export has no space used by
    sleeping sessions, so these have none."""
    request = [*S, "session_id", "request_id"]
    awake = F.when(norm_status(F.col("status")) != "sleeping", F.col("request_id"))
    requests = _t(spark, root, "processes").filter("ecid = 0").select(*S, "session_id", awake.alias("request_id")).distinct()
    none = F.lit(0).cast("long")
    space = [F.col("tempdb_pages").alias("user_alloc"), none.alias("internal_alloc"), none.alias("user_dealloc"), none.alias("internal_dealloc")]
    used = _t(spark, root, "tasks").select(*request, *space)
    return operations.tempdb_usage(requests, used, used.drop("request_id").limit(0))


def request_task_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Change in each request's reads, writes, context switches, CPU and tempdb pages since
    the server's previous snapshot, summed over its tasks."""
    return tasks.request_task_deltas(_t(spark, root, "tasks"), _t(spark, root, "processes"))


def request_resource_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Active requests with the CPU, reads, writes and tempdb pages of all their tasks, the
    processor use of the server, the agent job, and the blocker's statement and the object
    it holds."""
    return report.request_resource_rollup(*[_t(spark, root, name) for name in ("processes", "tasks", "jobs", "sql_text", "scheduler_monitor")])


def outer_command(spark: SparkSession, root: str) -> DataFrame:
    """The outer batch each session sent, as captured at the previous snapshot, kept
    only when the session has not begun another request since (same login and same
    last-batch time); NULL otherwise."""
    return report.outer_command(_t(spark, root, "processes"), _t(spark, root, "sql_text"))


def request_plans(spark: SparkSession, root: str, level: int = 1) -> DataFrame:
    """The cached plan of each running statement (level 1) or of its whole batch (level
    2) from the latest statistics not after the snapshot; a request whose plan is not
    cached keeps a marker instead of vanishing."""
    return report.request_plans(_t(spark, root, "processes"), _t(spark, root, "query_stats"), level)


def session_settings(spark: SparkSession, root: str) -> DataFrame:
    """Per session a record of how it is connected: client host and process, program,
    login, Windows domain and user, network address and login time."""
    return report.session_settings(_t(spark, root, "processes"))


def _locks(spark: SparkSession, root: str) -> DataFrame:
    """The lock snapshots, each exported row once."""
    return distinct_by_snapshot(_t(spark, root, "locks"))


def lock_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of locks held and awaited per request, database, object and lock kind."""
    return locks.lock_summary(_locks(spark, root))


def lock_object_names(spark: SparkSession, root: str) -> DataFrame:
    """The lock summary with the names of the locked databases, schemas and objects, and
    the id of the locked index."""
    return locks.lock_object_names(_locks(spark, root), _t(spark, root, "database_catalog"), _t(spark, root, "objects"))


def nested_locks(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per request: databases, the objects within them and their locks
    with mode, status and count, every list sorted."""
    return locks.nested_locks(_locks(spark, root), _t(spark, root, "database_catalog"), _t(spark, root, "objects"))


def blocked_object_info(spark: SparkSession, root: str) -> DataFrame:
    """For every lock wait of a blocked request: the lock type and the named database,
    object and index, the file and page, metadata resource or application lock."""
    return locks.blocked_object_info(
        *[_t(spark, root, name) for name in ("processes", "blocking_history", "database_catalog", "objects")]
    )


def blocking_report(spark: SparkSession, root: str) -> DataFrame:
    """Readable report per blocked session and sample: its blocker and root, the wait
    resource resolved to lock kind, database, object, heap or index, file and page,
    the resource as ``database.schema.object``, both statements and the wait."""
    return blocking.blocking_report(*[_t(spark, root, name) for name in ("blocking_history", "database_catalog", "objects")])


def io_stalls(spark: SparkSession, root: str) -> DataFrame:
    """Sampled I/O stall per database file, worst first."""
    return waits.io_stalls(_t(spark, root, "processes"), _t(spark, root, "database_catalog"))


def snapshots_on_secondaries(spark: SparkSession, root: str) -> DataFrame:
    """Database snapshots that sit on a server which is not the primary replica of an
    availability group it belongs to, once per group."""
    return events.snapshots_on_secondaries(_t(spark, root, "database_catalog"), _t(spark, root, "event_log"))


def troubleshoot_pack(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The troubleshooting bundle as one table: recorded deadlocks, what ran,
    which transactions were open and what was waited for at each server's
    latest snapshot, and its ``n`` top statements by CPU and by reads.

    Each finding is a row with its subject, one figure (victims, seconds,
    minutes, wait milliseconds or CPU time) and the rest as JSON.  Index usage
    is a table of its own: ``catalog.index_usage_report``.
    """
    texts, databases = _t(spark, root, "sql_text"), _t(spark, root, "database_catalog")
    sections = [
        ("deadlocks", events.deadlock_events(_t(spark, root, "event_log")), "file_offset", "victim_count"),
        ("requests", activity.running_requests(waits.latest_snapshot(_t(spark, root, "processes")), texts), "session_id", "seconds"),
        ("transactions", transactions.open_transactions(waits.latest_snapshot(_t(spark, root, "locks")), databases), "session_id", "age_minutes"),
        ("waits", waits.wait_ranking(waits.latest_snapshot(_t(spark, root, "wait_stats"))), "wait_type", "wait_time_ms"),
        ("queries", query_stats.top_queries(_t(spark, root, "query_stats"), texts, databases, n), "sql_handle", "total_cpu"),
    ]
    parts = [
        found.select(
            F.lit(name).alias("section"), "server", F.col(subject).cast("string").alias("subject"), F.col(figure).cast("bigint").alias("figure"),
            F.to_json(F.struct(*[c for c in found.columns if c not in ("server", subject, figure)])).alias("details"),
        )
        for name, found, subject, figure in sections
    ]
    return reduce(DataFrame.unionByName, parts)
