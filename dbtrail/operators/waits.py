"""Wait statistics: interval deltas, Pareto reports, rankings and trends.

Wait counters are cumulative per server, so every interval figure comes
from a snapshot and the one just before it.  The "previous snapshot" is found
on the short list of distinct snapshots per server and the counters are then
joined on (server, previous snapshot, wait type), which distributes by the
full key instead of funnelling a busy server into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbtrail.functions.numeric import ratio_half_up
from dbtrail.functions.resources import page_resource
from dbtrail.operators.activity import snapshot_sequence
from dbtrail.operators.common import S, distinct_by_snapshot

# Idle wait types left out of the cumulative CPU-pressure check.
CPU_PRESSURE_IGNORED = (
    "CLR_SEMAPHORE",
    "CLR_AUTO_EVENT",
    "CLR_MANUAL_EVENT",
    "LAZYWRITER_SLEEP",
    "RESOURCE_QUEUE",
    "SLEEP_TASK",
    "SLEEP_SYSTEMTASK",
    "SQLTRACE_BUFFER_FLUSH",
    "WAITFOR",
)

# Benign background wait types left out of the interval wait report.
BENIGN_WAITS = (
    "BROKER_EVENTHANDLER", "BROKER_RECEIVE_WAITFOR",
    "BROKER_TASK_STOP", "BROKER_TO_FLUSH",
    "BROKER_TRANSMITTER", "CHECKPOINT_QUEUE",
    "CHKPT", "CLR_AUTO_EVENT",
    "CLR_MANUAL_EVENT", "CLR_SEMAPHORE",
    "DBMIRROR_DBM_EVENT", "DBMIRROR_EVENTS_QUEUE",
    "DBMIRROR_WORKER_QUEUE", "DBMIRRORING_CMD",
    "DIRTY_PAGE_POLL", "DISPATCHER_QUEUE_SEMAPHORE",
    "EXECSYNC", "FSAGENT",
    "FT_IFTS_SCHEDULER_IDLE_WAIT", "FT_IFTSHC_MUTEX",
    "HADR_CLUSAPI_CALL", "HADR_FILESTREAM_IOMGR_IOCOMPLETION",
    "HADR_LOGCAPTURE_WAIT", "HADR_NOTIFICATION_DEQUEUE",
    "HADR_TIMER_TASK", "HADR_WORK_QUEUE",
    "KSOURCE_WAKEUP", "LAZYWRITER_SLEEP",
    "LOGMGR_QUEUE", "ONDEMAND_TASK_QUEUE",
    "PWAIT_ALL_COMPONENTS_INITIALIZED",
    "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP",
    "QDS_SHUTDOWN_QUEUE",
    "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP",
    "REQUEST_FOR_DEADLOCK_SEARCH", "RESOURCE_QUEUE",
    "SERVER_IDLE_CHECK", "SLEEP_BPOOL_FLUSH",
    "SLEEP_DBSTARTUP", "SLEEP_DCOMSTARTUP",
    "SLEEP_MASTERDBREADY", "SLEEP_MASTERMDREADY",
    "SLEEP_MASTERUPGRADED", "SLEEP_MSDBSTARTUP",
    "SLEEP_SYSTEMTASK", "SLEEP_TASK",
    "SLEEP_TEMPDBSTARTUP", "SNI_HTTP_ACCEPT",
    "SP_SERVER_DIAGNOSTICS_SLEEP", "SQLTRACE_BUFFER_FLUSH",
    "SQLTRACE_INCREMENTAL_FLUSH_SLEEP",
    "SQLTRACE_WAIT_ENTRIES", "WAIT_FOR_RESULTS",
    "WAITFOR", "WAITFOR_TASKSHUTDOWN",
    "WAIT_XTP_HOST_WAIT", "WAIT_XTP_OFFLINE_CKPT_NEW_LOG",
    "WAIT_XTP_CKPT_CLOSE", "XE_DISPATCHER_JOIN",
    "XE_DISPATCHER_WAIT", "XE_TIMER_EVENT",
)


def wait_stats_delta(wait_stats: DataFrame) -> DataFrame:
    """Per server, wait type and consecutive snapshot pair: the change in wait
    time, signal time and task count.  A type new in the later snapshot counts
    in full if its wait time is positive; an existing one only if both its
    count and wait time grew, so counter resets drop out."""
    rows = distinct_by_snapshot(wait_stats)
    seq = snapshot_sequence(rows).filter(F.col("prev_snapshot_ts").isNotNull())
    cur = rows.join(seq, S)
    prev = rows.select(
        "server",
        F.col("snapshot_ts").alias("prev_snapshot_ts"),
        "wait_type",
        F.col("waiting_tasks_count").alias("_tasks"),
        F.col("wait_time_ms").alias("_wait"),
        F.col("signal_wait_time_ms").alias("_signal"),
    )
    j = cur.join(prev, ["server", "prev_snapshot_ts", "wait_type"], "left")
    new = F.col("_wait").isNull()
    grew = (F.col("waiting_tasks_count") > F.col("_tasks")) & (F.col("wait_time_ms") > F.col("_wait"))
    keep = F.when(new, F.col("wait_time_ms") > 0).otherwise(grew)

    def d(c, p):
        return F.when(new, F.col(c)).otherwise(F.col(c) - F.col(p))

    return j.filter(keep).select(
        *S,
        "prev_snapshot_ts",
        "wait_type",
        d("wait_time_ms", "_wait").alias("wait_ms"),
        d("signal_wait_time_ms", "_signal").alias("signal_ms"),
        d("waiting_tasks_count", "_tasks").alias("tasks"),
    )


def _pareto(waits: DataFrame, keys: list[str], threshold: int) -> DataFrame:
    """Rank waits within ``keys`` and keep them while the share before them is
    under ``threshold`` percent (integer comparison, no rounding)."""
    w = Window.partitionBy(*keys).orderBy(F.col("wait").desc(), F.col("wait_type").asc())
    before = F.coalesce(F.sum("wait").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = waits.select(
        "*",
        F.row_number().over(w).alias("rank"),
        before.alias("_before"),
        F.sum("wait").over(Window.partitionBy(*keys)).alias("_total"),
    )
    kept = ranked.filter(F.lit(100) * F.col("_before") < F.lit(threshold) * F.col("_total"))
    res = F.col("wait") - F.col("signal")
    tasks = F.col("tasks")
    return kept.select(
        *keys,
        "wait_type",
        "rank",
        ratio_half_up(F.col("wait"), F.lit(1000), 2, 16).alias("wait_s"),
        ratio_half_up(res, F.lit(1000), 2, 16).alias("resource_s"),
        ratio_half_up(F.col("signal"), F.lit(1000), 2, 16).alias("signal_s"),
        tasks.alias("waiting_tasks"),
        ratio_half_up(F.col("wait") * 100, F.col("_total"), 2, 5).alias("pct"),
        ratio_half_up((F.col("_before") + F.col("wait")) * 100, F.col("_total"), 2, 5).alias("running_pct"),
        F.coalesce(ratio_half_up(F.col("wait"), tasks * 1000, 4, 16), F.lit(0).cast("decimal(16,4)")).alias("avg_wait_s"),
        F.coalesce(ratio_half_up(res, tasks * 1000, 4, 16), F.lit(0).cast("decimal(16,4)")).alias("avg_res_s"),
        F.coalesce(ratio_half_up(F.col("signal"), tasks * 1000, 4, 16), F.lit(0).cast("decimal(16,4)")).alias("avg_sig_s"),
    )


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Rows of each server's latest snapshot."""
    last = df.groupBy("server").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return df.join(last, S, "left_semi")


def cpu_pressure_waits(
    wait_stats: DataFrame, ignore=CPU_PRESSURE_IGNORED, threshold: int = 95
) -> DataFrame:
    """Pareto of cumulative waits at each server's latest snapshot."""
    rows = latest_snapshot(distinct_by_snapshot(wait_stats)).filter(~F.col("wait_type").isin(*ignore))
    waits = rows.select(
        "server",
        "wait_type",
        F.col("wait_time_ms").alias("wait"),
        F.col("signal_wait_time_ms").alias("signal"),
        F.col("waiting_tasks_count").alias("tasks"),
    )
    return _pareto(waits, ["server"], threshold)


def _snapshot_at(rows: DataFrame, when: str) -> DataFrame:
    """Each server's counters at its latest snapshot not after ``when``."""
    upto = rows.filter(F.col("snapshot_ts") <= F.lit(when).cast("timestamp_ntz"))
    last = upto.groupBy("server").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return upto.join(last, S, "left_semi")


def wait_interval(wait_stats: DataFrame, start: str, end: str) -> DataFrame:
    """Per server the change between its snapshots at ``start`` and ``end``
    (the latest not after each), by the same rules as consecutive deltas."""
    rows = distinct_by_snapshot(wait_stats)
    a = _snapshot_at(rows, start).select(
        "server", F.col("snapshot_ts").alias("prev_snapshot_ts"), "wait_type",
        F.col("waiting_tasks_count").alias("_tasks"), F.col("wait_time_ms").alias("_wait"),
        F.col("signal_wait_time_ms").alias("_signal"),
    )
    b = _snapshot_at(rows, end)
    prev = a.select("server", "prev_snapshot_ts").distinct()
    j = b.join(prev, "server").filter(F.col("snapshot_ts") > F.col("prev_snapshot_ts")).join(
        a, ["server", "prev_snapshot_ts", "wait_type"], "left"
    )
    new = F.col("_wait").isNull()
    grew = (F.col("waiting_tasks_count") > F.col("_tasks")) & (F.col("wait_time_ms") > F.col("_wait"))

    def d(c, p):
        return F.when(new, F.col(c)).otherwise(F.col(c) - F.col(p))

    return j.filter(F.when(new, F.col("wait_time_ms") > 0).otherwise(grew)).select(
        *S, "prev_snapshot_ts", "wait_type",
        d("wait_time_ms", "_wait").alias("wait_ms"),
        d("signal_wait_time_ms", "_signal").alias("signal_ms"),
        d("waiting_tasks_count", "_tasks").alias("tasks"),
    )


def wait_stats_report(
    wait_stats: DataFrame, ignore=BENIGN_WAITS, threshold: int = 95, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Interval wait report: the waits that make up the first ``threshold``
    percent of the interval's non-benign wait time, with shares and per-wait
    means.  By default every pair of consecutive snapshots of a server is an
    interval; with ``start`` and ``end`` there is one interval per server,
    between its snapshots at those times."""
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    deltas = wait_stats_delta(wait_stats) if start is None else wait_interval(wait_stats, start, end)
    waits = deltas.filter(~F.col("wait_type").isin(*ignore)).select(
        *S,
        "prev_snapshot_ts",
        "wait_type",
        F.col("wait_ms").alias("wait"),
        F.col("signal_ms").alias("signal"),
        "tasks",
    )
    return _pareto(waits, [*S, "prev_snapshot_ts"], threshold)


def wait_ranking(wait_stats: DataFrame) -> DataFrame:
    """All counters of every snapshot ranked by total wait time."""
    rows = distinct_by_snapshot(wait_stats)
    w = Window.partitionBy(*S).orderBy(F.col("wait_time_ms").desc(), F.col("wait_type").asc())
    return rows.withColumn("rank", F.row_number().over(w))


def wait_trend_daily(wait_stats: DataFrame) -> DataFrame:
    """Daily wait time per server and wait type, summed from interval deltas
    so restarts do not distort totals, with each type's share of the day."""
    d = wait_stats_delta(wait_stats).withColumn("day", F.to_date("snapshot_ts"))
    g = d.groupBy("server", "day", "wait_type").agg(
        F.sum("wait_ms").alias("wait_ms"),
        F.sum("signal_ms").alias("signal_ms"),
        F.sum("tasks").alias("tasks"),
        F.count(F.lit(1)).alias("intervals"),
    )
    day_total = F.sum("wait_ms").over(Window.partitionBy("server", "day"))
    return g.withColumn("share", F.try_divide(F.col("wait_ms").cast("double"), day_total.cast("double")))


def io_stalls(processes: DataFrame, database_catalog: DataFrame) -> DataFrame:
    """Sampled I/O stall per database file, worst first.

    Page-I/O latch waits name their page as ``db:file:page``; shared waits
    are reads and exclusive or update waits are writes.  Per file: number of
    sampled waits and their summed and mean (to one decimal) wait time for
    reads, writes and both.
    """
    rows = distinct_by_snapshot(processes.filter(F.col("wait_type").startswith("PAGEIOLATCH_")))
    rows = rows.withColumn("_p", page_resource(F.col("wait_resource"))).filter(F.col("_p").isNotNull())
    is_read = F.col("wait_type") == "PAGEIOLATCH_SH"
    g = rows.groupBy("server", F.col("_p.db").alias("database_id"), F.col("_p.file").alias("file_id")).agg(
        F.count(F.when(is_read, 1)).alias("reads"),
        F.sum(F.when(is_read, F.col("wait_time")).otherwise(0)).alias("read_stall_ms"),
        F.count(F.when(~is_read, 1)).alias("writes"),
        F.sum(F.when(~is_read, F.col("wait_time")).otherwise(0)).alias("write_stall_ms"),
    )
    dbs = database_catalog.select("server", "database_id", F.col("name").alias("database_name")).dropDuplicates(
        ["server", "database_id"]
    )
    total = F.col("read_stall_ms") + F.col("write_stall_ms")
    return (
        g.join(dbs, ["server", "database_id"], "left")
        .select(
            "server",
            "database_id",
            "database_name",
            "file_id",
            "reads",
            "read_stall_ms",
            ratio_half_up(F.col("read_stall_ms"), F.col("reads") + 1, 1, 20).alias("avg_read_stall_ms"),
            "writes",
            "write_stall_ms",
            ratio_half_up(F.col("write_stall_ms"), F.col("writes") + 1, 1, 20).alias("avg_write_stall_ms"),
            total.alias("io_stall_ms"),
            ratio_half_up(total, F.col("reads") + F.col("writes") + 1, 1, 20).alias("avg_io_stall_ms"),
        )
        .orderBy(F.col("avg_io_stall_ms").desc(), "server", "database_id", "file_id")
    )
