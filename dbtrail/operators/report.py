"""The activity report and the request-level details it is built from.

``activity_report`` composes the session operators: pick sessions, add their
blockers, join the request details (waits, statement, blocking counts, past
runtime, deltas, agent job), then sort and format.  Joins that a report does
not ask for are not planned at all, because Catalyst cannot drop a left join
whose key it does not know to be unique.
"""

from __future__ import annotations

import fnmatch

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbtrail.functions.text import add_active_statement, bmp_flag, idiv, is_zero_handle, norm_status, rtrim_blanks
from dbtrail.operators import activity as act
from dbtrail.functions.chains import ancestor_pairs, blocker_walks
from dbtrail.operators.common import S, distinct_by_snapshot, is_blocked, main_rows
from dbtrail.operators.health import cpu_utilization
from dbtrail.operators.locks import inferred_locks, lock_resource, nested_locks
from dbtrail.operators.transactions import transaction_log_usage

SESSION = [*S, "session_id"]


def one_row_per_session(processes: DataFrame) -> DataFrame:
    """Main rows, one per session and snapshot (the first in a fixed order
    when an export carries two different rows for a session)."""
    main = main_rows(processes)
    w = Window.partitionBy(*SESSION).orderBy(*[F.col(c).asc_nulls_last() for c in main.columns if c not in SESSION])
    return main.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _db_names(database_catalog: DataFrame) -> DataFrame:
    return database_catalog.select("server", "database_id", F.col("name").alias("database_name")).dropDuplicates(
        ["server", "database_id"]
    )


def enrich_requests(processes: DataFrame, database_catalog: DataFrame) -> DataFrame:
    """One row per session with its request (awake sessions only), start time
    and elapsed time by fallback (last batch, then login), and metrics."""
    main = one_row_per_session(processes)
    threads = (
        processes.select(*SESSION, "ecid").groupBy(*SESSION).agg(F.countDistinct("ecid").cast("int").alias("tasks"))
    )
    status = norm_status(F.col("status"))
    awake = status != "sleeping"
    start = F.coalesce(F.col("last_batch"), F.col("login_time"))
    return (
        main.join(threads, SESSION, "left")
        .join(_db_names(database_catalog), ["server", "database_id"], "left")
        .select(
            *SESSION,
            F.when(awake, F.col("request_id")).alias("request_id"),
            status.alias("status"),
            start.alias("start_time"),
            F.timestamp_diff("MILLISECOND", start, F.col("snapshot_ts")).alias("elapsed_ms"),
            "cpu",
            F.col("physical_io").alias("reads"),
            (F.col("memory_usage") * 8).alias("used_memory_kb"),
            F.col("open_tran").alias("open_tran_count"),
            "tasks",
            F.when(awake, F.col("cmd")).alias("command"),
            "login_name",
            rtrim_blanks(F.col("host_name")).alias("host_name"),
            rtrim_blanks(F.col("program_name")).alias("program_name"),
            "database_name",
            "login_time",
            "sql_handle",
            "stmt_start",
            "stmt_end",
            "cmd",
        )
    )


def _wait_summary(tasks: DataFrame, database_catalog: DataFrame) -> DataFrame:
    """``wait_info`` per request from its tasks' ``wait_type``, ``wait_resource`` and ``wait_time``."""
    waits = tasks.filter((F.col("wait_time") > 0) & (F.col("wait_type") != "OLEDB")).select(
        *SESSION, "request_id", "wait_type", "wait_resource", "wait_time"
    )
    stats = act.with_wait_names(waits, database_catalog).groupBy(*SESSION, "request_id", "wait_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("wait_time").alias("lo"),
        idiv(F.sum("wait_time"), F.count(F.lit(1))).alias("avg"),
        F.max("wait_time").alias("hi"),
    )
    n = F.col("n")
    values = (
        F.when(F.col("lo") == F.col("hi"), F.col("lo").cast("string"))
        .when(n == 2, F.concat_ws("/", F.col("lo").cast("string"), F.col("hi").cast("string")))
        .otherwise(F.concat_ws("/", F.col("lo").cast("string"), F.col("avg").cast("string"), F.col("hi").cast("string")))
    )
    text = F.concat(F.lit("("), n.cast("string"), F.lit("x: "), values, F.lit("ms)"), F.col("wait_name"))
    key = F.struct(
        (~F.col("wait_name").startswith("LCK_")).alias("not_lock"), (-n).alias("neg_n"), F.col("wait_name"), text.alias("text")
    )
    return stats.groupBy(*SESSION, "request_id").agg(F.array_sort(F.collect_list(key)).alias("_w")).select(
        *SESSION, "request_id", F.array_join(F.transform("_w", lambda x: x["text"]), ", ").alias("wait_info")
    )


def task_wait_summary(tasks: DataFrame, database_catalog: DataFrame) -> DataFrame:
    """Per request: its tasks, their I/O, context switches and CPU, and a
    summary of their waits as ``(Nx: min/avg/maxms)WAIT`` (one value when all
    are equal, two when N is 2), lock waits first, then by count and name.
    A task that waits for a processor waits on ``RUNNABLE``."""
    runnable = (F.col("task_state") == "RUNNABLE") & F.col("wait_type").isNull()
    rows = distinct_by_snapshot(tasks).withColumns({
        "wait_time": F.when(runnable, F.col("runnable_ms")).otherwise(F.col("wait_ms")),
        "wait_type": F.when(runnable, "RUNNABLE").otherwise(F.col("wait_type")),
    })
    sums = ("pending_io_count", "context_switches", "cpu_ms", "reads", "writes")
    totals = rows.groupBy(*SESSION, "request_id").agg(
        F.count(F.lit(1)).cast("int").alias("tasks"), *[F.sum(c).alias(c) for c in sums]
    )
    return totals.join(_wait_summary(rows, database_catalog), [*SESSION, "request_id"], "left")


def thread_wait_summary(processes: DataFrame, database_catalog: DataFrame) -> DataFrame:
    """The wait summary of every awake request and its runnable threads, from thread snapshots."""
    status = norm_status(F.col("status"))
    rows = distinct_by_snapshot(processes.filter(status != "sleeping"))
    totals = rows.groupBy(*SESSION, "request_id").agg(F.count(F.when(status == "runnable", 1)).alias("runnable_tasks"))
    return totals.join(_wait_summary(rows, database_catalog), [*SESSION, "request_id"], "left")


def format_duration(ms: Column) -> Column:
    """``dd hh:mm:ss.mss``; days keep all their digits (at least two)."""
    days = idiv(ms, 86_400_000)
    rest = ms % 86_400_000
    return F.format_string(
        "%02d %02d:%02d:%02d.%03d",
        days, idiv(rest, 3_600_000), idiv(rest % 3_600_000, 60_000), idiv(rest % 60_000, 1000), rest % 1000,
    )


NUMERIC_REPORT_COLUMNS = ["cpu", "reads", "used_memory_kb", "tasks", "open_tran_count", "blocked_session_count"]


def format_activity(report: DataFrame, mode: int = 1, width: int = 30) -> DataFrame:
    """Render report numbers: mode 0 keeps raw types; mode 1 pads to the
    widest value in the snapshot; mode 2 pads to a fixed ``width``.  Elapsed
    times become ``dd hh:mm:ss.mss`` and counts get thousands separators."""
    if mode == 0:
        return report
    if mode not in (1, 2):
        raise ValueError("format mode must be 0, 1 or 2")
    out = report
    if "elapsed_ms" in out.columns:
        out = out.withColumn("elapsed", format_duration(F.col("elapsed_ms")))
    for c in [c for c in NUMERIC_REPORT_COLUMNS if c in out.columns]:
        out = out.withColumn(c, F.format_number(F.col(c).cast("double"), 0))
    padded = [c for c in ["elapsed", *NUMERIC_REPORT_COLUMNS] if c in out.columns]
    for c in padded:
        w = F.max(F.length(c)).over(Window.partitionBy(*S)) if mode == 1 else F.greatest(F.lit(width), F.length(c))
        out = out.withColumn(c, F.lpad(F.col(c), w, " "))
    return out


# Sort keys of the report and their direction (start time oldest first,
# resource figures largest first).
SORT_KEYS = {
    "start_time": "asc",
    "session_id": "asc",
    "login_time": "asc",
    "login_name": "asc",
    "host_name": "asc",
    "program_name": "asc",
    "database_name": "asc",
    "status": "asc",
    "wait_info": "asc",
    "sql_text": "asc",
    "cpu": "desc",
    "reads": "desc",
    "elapsed_ms": "desc",
    "blocked_session_count": "desc",
    "blocking_session_id": "desc",
    "used_memory_kb": "desc",
    "tasks": "desc",
    "open_tran_count": "desc",
}


def _sort_key(name: str, column: str) -> Column:
    c = F.col(column)
    return c.asc_nulls_last() if SORT_KEYS[name] == "asc" else c.desc_nulls_last()


def session_frame(processes: DataFrame) -> DataFrame:
    """One row per session and snapshot with the facts every report needs,
    from a single shuffle of the thread rows.

    After de-duplication under the snapshot partitioning, the task count
    (per session) and the representative wait (per request: lock waits,
    then the longest, then the highest blocker) are windows inside that
    partitioning, and one main row per session is kept in a fixed order.
    """
    rows = distinct_by_snapshot(processes)
    blank = F.coalesce((F.col("wait_type") == "CXPACKET") | F.coalesce(F.col("wait_time") == 0, F.lit(True)), F.lit(False))
    rows = rows.select(
        "*",
        F.when(blank, F.lit(None).cast("string")).otherwise(F.col("wait_type")).alias("_wt"),
        F.when(blank, F.lit(None).cast("string")).otherwise(F.col("wait_resource")).alias("_wr"),
        F.when(blank, F.lit(0).cast("bigint")).otherwise(F.col("wait_time")).alias("_wtime"),
        F.when(F.col("blocked") == F.col("session_id"), F.lit(0)).otherwise(F.col("blocked")).alias("_blk"),
    )
    per_session = Window.partitionBy(*SESSION)
    ranked = Window.partitionBy(*SESSION, "request_id").orderBy(
        F.coalesce(F.col("_wt").startswith("LCK_"), F.lit(False)).desc(),
        F.col("_wtime").desc_nulls_last(),
        F.col("_blk").desc_nulls_last(),
        F.col("_wt").asc_nulls_last(),
        F.col("_wr").asc_nulls_last(),
    ).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    top = F.first(F.struct(F.col("_wt").alias("wait_type"), F.col("_wtime").alias("wait_time"), F.col("_blk").alias("blocker"))).over(ranked)
    rows = rows.withColumn("tasks", F.size(F.collect_set("ecid").over(per_session)).cast("int")).withColumn("_top", top)
    main = rows.filter(F.col("ecid") == 0).drop("_wt", "_wr", "_wtime", "_blk")
    order = [F.col(c).asc_nulls_last() for c in processes.columns if c not in SESSION]
    main = main.withColumn("_rn", F.row_number().over(Window.partitionBy(*SESSION).orderBy(*order)))
    return main.filter(F.col("_rn") == 1).drop("_rn")


def activity_report(
    processes: DataFrame,
    sql_text: DataFrame,
    database_catalog: DataFrame,
    query_stats: DataFrame | None = None,
    include: dict | None = None,
    exclude: dict | None = None,
    show_sleeping: int = 1,
    show_system: bool = False,
    find_blockers: bool = True,
    get_avg_time: bool = False,
    get_deltas: bool = False,
    sort: str = "start_time",
    format_mode: int = 1,
    jobs: DataFrame | None = None,
    get_task_info: bool = False,
    get_locks: bool = False,
    get_outer_command: bool = False,
    get_plans: int = 0,
    get_additional_info: bool = False,
    transactions: DataFrame | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Whole activity snapshot: one row per selected session with its wait,
    blocker, statement, blocking count and resources; filtered, sorted and
    formatted by the switches.  ``include`` / ``exclude`` map one of
    ``session_id``, ``program``, ``login``, ``host``, ``database`` to a value
    (an id, or a SQL LIKE pattern matched case-insensitively).

    Optional details, each one more join on one row per session: the
    per-label task wait summary (``get_task_info``), the nested locks
    (``get_locks``), the outer batch (``get_outer_command``), the cached plan
    of the statement (``get_plans=1``) or batch (``2``), the connection
    record (``get_additional_info``), and the log usage of open
    transactions (``transactions``: lock rows, see
    :func:`dbtrail.operators.transactions.transaction_log_usage`).
    ``columns`` lists name patterns (``*`` wildcards); the output keeps the
    matching columns, placed by the first pattern each one matches.

    The thread rows are shuffled once (:func:`session_frame`); blocking
    counts and blockers of the selected sessions come from one walk of each
    snapshot's wait-for graph; only joins on one-row-per-session frames and
    the statement text follow."""
    if sort not in SORT_KEYS:
        raise ValueError(f"sort must be one of {sorted(SORT_KEYS)}")
    if show_sleeping not in (0, 1, 2):
        raise ValueError("show_sleeping must be 0, 1 or 2")
    if get_plans not in (0, 1, 2):
        raise ValueError("get_plans must be 0, 1 or 2")
    if get_plans and query_stats is None:
        raise ValueError("get_plans needs query_stats")
    main = session_frame(processes).join(_db_names(database_catalog), ["server", "database_id"], "left")
    main = main.withColumn("_db_name", F.col("database_name"))
    main = main.withColumn("_selected", act.session_keep(include, exclude, show_sleeping, show_system))
    edges = main.filter(is_blocked(F.col("session_id"), F.col("blocked"))).select(
        *SESSION, F.col("blocked").alias("blocker")
    )
    pairs = ancestor_pairs(blocker_walks(edges, S), S)
    counts = pairs.groupBy(*S, F.col("ancestor").alias("session_id")).agg(
        F.count(F.lit(1)).cast("int").alias("blocked_session_count")
    )
    selected = main.filter("_selected").select(*SESSION)
    if find_blockers:
        blockers = pairs.join(selected, SESSION, "left_semi").select(*S, F.col("ancestor").alias("session_id"))
        members = blockers.distinct().join(selected, SESSION, "left_anti")
        main = main.join(members.withColumn("_blocker_of_selected", F.lit(True)), SESSION, "left")
        main = main.filter(F.col("_selected") | F.coalesce(F.col("_blocker_of_selected"), F.lit(False)))
    else:
        main = main.filter("_selected")
    status = norm_status(F.col("status"))
    awake = status != "sleeping"
    start = F.coalesce(F.col("last_batch"), F.col("login_time"))
    rep = main.select(
        *SESSION,
        F.when(awake, F.col("request_id")).alias("request_id"),
        status.alias("status"),
        start.alias("start_time"),
        F.timestamp_diff("MILLISECOND", start, F.col("snapshot_ts")).alias("elapsed_ms"),
        "cpu",
        F.col("physical_io").alias("reads"),
        (F.col("memory_usage") * 8).alias("used_memory_kb"),
        F.col("open_tran").alias("open_tran_count"),
        "tasks",
        F.when(awake, F.col("cmd")).alias("command"),
        "login_name",
        rtrim_blanks(F.col("host_name")).alias("host_name"),
        rtrim_blanks(F.col("program_name")).alias("program_name"),
        "database_name",
        "login_time",
        "sql_handle",
        "stmt_start",
        "stmt_end",
        "cmd",
        F.col("_selected").alias("is_selected"),
        F.when(awake & F.col("_top.wait_type").isNotNull(), F.concat(
            F.lit("("), F.col("_top.wait_time").cast("string"), F.lit("ms)"), F.col("_top.wait_type"))).alias("wait_info"),
        F.when(awake, F.col("_top.blocker")).alias("blocking_session_id"),
    )
    texts = sql_text.select("server", "sql_handle", "text").dropDuplicates(["server", "sql_handle"]).withColumn(
        "_bmp", bmp_flag(F.col("text"))
    )
    rep = rep.join(texts, ["server", "sql_handle"], "left")
    rep = add_active_statement(rep, "text", "stmt_start", "stmt_end", "cmd", "sql_text", "_whole", bmp="_bmp")
    rep = rep.withColumn("sql_text", F.when(~is_zero_handle(F.col("sql_handle")), F.col("sql_text")))
    rep = rep.join(counts, SESSION, "left").withColumn(
        "blocked_session_count", F.coalesce("blocked_session_count", F.lit(0))
    )
    if get_avg_time and query_stats is not None:
        rep = rep.join(act.historical_avg_runtime(processes, query_stats).groupBy(*SESSION).agg(F.max("avg_elapsed_ms").alias("avg_elapsed_ms")), SESSION, "left")
    if get_deltas:
        deltas = [F.max(c).alias(c) for c in ("cpu_delta", "io_delta", "memory_delta")]
        rep = rep.join(act.request_deltas(processes).groupBy(*SESSION).agg(*deltas), SESSION, "left")
    if jobs is not None:
        rep = rep.join(act.agent_job_sessions(processes, jobs).drop("job_id").dropDuplicates(SESSION), SESSION, "left")
    if get_task_info:
        tasks = thread_wait_summary(processes, database_catalog).select(
            *SESSION, "request_id", F.col("wait_info").alias("task_wait_info"), "runnable_tasks"
        )
        rep = rep.join(tasks, [*SESSION, "request_id"], "left")
    if get_locks:
        locks = nested_locks(inferred_locks(processes), database_catalog).groupBy(*SESSION).agg(
            F.concat(F.lit("["), F.array_join(F.array_sort(F.collect_list("locks")), ","), F.lit("]")).alias("locks")
        )
        rep = rep.join(locks, SESSION, "left")
    if get_outer_command:
        rep = rep.join(outer_command(processes, sql_text).select(*SESSION, "outer_command"), SESSION, "left")
    if get_plans:
        plans = request_plans(processes, query_stats, get_plans).select(*SESSION, "plan_handle", "plan_status")
        rep = rep.join(plans, SESSION, "left")
    if get_additional_info:
        rep = rep.join(session_settings(processes).withColumnRenamed("settings", "additional_info"), SESSION, "left")
    if transactions is not None:
        requests = main.select(*SESSION, "request_id", F.lit(None).cast("long").alias("transaction_id"))
        tran = transaction_log_usage(transactions, requests, database_catalog).groupBy(*SESSION).agg(
            F.array_join(F.array_sort(F.collect_list("tran_log_writes")), ", ").alias("tran_log_writes"),
            F.min("tran_start_time").alias("tran_start_time"),
        )
        rep = rep.join(tran, SESSION, "left")
    rep = rep.drop("text", "_bmp", "_whole", "stmt_start", "stmt_end", "cmd")
    out = format_activity(rep.withColumns({"_by": F.col(sort), "_id": F.col("session_id")}), format_mode)
    out = out.orderBy(*S, _sort_key(sort, "_by"), "_id").drop("_by", "_id")
    return select_columns(out, columns) if columns else out


def select_columns(df: DataFrame, patterns: list[str]) -> DataFrame:
    """Columns matching the name patterns, each placed by the first pattern
    it matches; the snapshot key always leads."""
    chosen = list(S)
    for pattern in patterns:
        for c in df.columns:
            if fnmatch.fnmatchcase(c, pattern) and c not in chosen:
                chosen.append(c)
    return df.select(*chosen)


def server_cpu_at(snapshots: DataFrame, scheduler_monitor: DataFrame) -> DataFrame:
    """(server, snapshot_ts, server_cpu): percent of processor time in use at each
    snapshot, from the latest record within the hours before it."""

    def hour(ts: str) -> Column:
        return F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))

    # a record serves the snapshots of its own hour and of the next one
    records = cpu_utilization(scheduler_monitor).filter("total_cpu IS NOT NULL").select(
        "server", "event_time", "total_cpu", F.explode(F.array(hour("event_time"), hour("event_time") + 1)).alias("_hour")
    )
    at = snapshots.select(*S).distinct().withColumn("_hour", hour("snapshot_ts"))
    return at.join(records, ["server", "_hour"]).filter("event_time <= snapshot_ts").groupBy(*S).agg(
        F.max_by("total_cpu", F.struct("event_time", "total_cpu")).alias("server_cpu")
    )


def request_resource_rollup(
    processes: DataFrame, tasks: DataFrame, jobs: DataFrame, sql_text: DataFrame, scheduler_monitor: DataFrame
) -> DataFrame:
    """Running, runnable and suspended requests with the work of all their
    tasks, the processor use of their server, the agent job, and the blocker's
    statement and the object it holds.  Highest CPU first.

    Memory belongs to the session, so it is not summed over its threads.
    """
    request = [*SESSION, "request_id"]
    main = main_rows(processes.select(*request, "ecid", "status", "blocked", "memory_usage", "wait_type", "wait_resource"))
    active = main.filter(norm_status(F.col("status")).isin("running", "runnable", "suspended")).groupBy(*request).agg(
        F.max("memory_usage").alias("memory_pages"), F.max("blocked").alias("blocked"),
        F.max(F.when(F.col("wait_type").startswith("LCK_M_"), F.col("wait_resource"))).alias("lock_resource"),
    )
    work = tasks.groupBy(*request).agg(
        F.count(F.lit(1)).cast("int").alias("tasks"), F.sum("cpu_ms").alias("cpu"), F.sum("reads").alias("reads"),
        F.sum("writes").alias("writes"), F.sum("tempdb_pages").alias("tempdb_pages"),
    )
    # Statements are cut only for sessions that block one of these requests.
    blocking = active.filter(is_blocked(F.col("session_id"), F.col("blocked"))).select(*S, F.col("blocked").alias("session_id")).distinct()
    texts = sql_text.select("server", "sql_handle", "text").dropDuplicates(["server", "sql_handle"]).withColumn("_bmp", bmp_flag(F.col("text")))
    blockers = (
        processes.filter("ecid = 0").select(*SESSION, "sql_handle", "stmt_start", "stmt_end", "cmd")
        .filter(~is_zero_handle(F.col("sql_handle"))).join(blocking, SESSION, "left_semi").join(texts, ["server", "sql_handle"], "left")
    )
    statements = add_active_statement(blockers, "text", "stmt_start", "stmt_end", "cmd", bmp="_bmp").groupBy(
        *S, F.col("session_id").alias("blocked")
    ).agg(F.min("statement").alias("blocker_statement"))
    job = act.agent_job_sessions(processes, jobs).groupBy(*SESSION).agg(F.min(F.struct("job_name", "step_id")).alias("_job"))
    res = lock_resource(F.col("lock_resource"))
    return (
        active.join(work, request, "left").join(statements, [*S, "blocked"], "left").join(job, SESSION, "left")
        .join(server_cpu_at(active, scheduler_monitor), S, "left")
        .select(
            *request, "tasks", "cpu", "reads", "writes", "tempdb_pages", "memory_pages", "server_cpu", "_job.job_name", "_job.step_id",
            F.when(is_blocked(F.col("session_id"), F.col("blocked")), F.col("blocked")).alias("blocking_session_id"), "blocker_statement",
            res.getField("database_id").alias("blocked_database_id"),
            F.coalesce(res.getField("object_id"), res.getField("hobt_id")).alias("blocked_object_id"),
        )
        .orderBy(*S, F.col("cpu").desc_nulls_last(), "session_id")
    )


def outer_command(processes: DataFrame, sql_text: DataFrame) -> DataFrame:
    """The outer batch each session sent, as captured at the previous
    snapshot, kept only when the session has not begun another request
    since (same login and same last-batch time); NULL otherwise."""
    main = one_row_per_session(processes)
    seq = act.snapshot_sequence(processes)
    prev = main.filter(~is_zero_handle(F.col("sql_handle"))).select(
        "server",
        F.col("snapshot_ts").alias("prev_snapshot_ts"),
        "session_id",
        "login_time",
        F.col("last_batch").alias("_prev_batch"),
        F.col("sql_handle").alias("_prev_handle"),
    )
    texts = sql_text.select("server", F.col("sql_handle").alias("_prev_handle"), F.col("text").alias("_batch")).dropDuplicates(
        ["server", "_prev_handle"]
    )
    j = (
        main.join(seq, S)
        .join(prev, ["server", "prev_snapshot_ts", "session_id", "login_time"], "left")
        .join(texts, ["server", "_prev_handle"], "left")
    )
    same = F.coalesce(F.col("_prev_batch") == F.col("last_batch"), F.lit(False))
    return j.select(
        *SESSION,
        F.col("prev_snapshot_ts").alias("captured_at"),
        F.when(same, F.col("_batch")).alias("outer_command"),
        same.alias("still_current"),
    )


def request_plans(processes: DataFrame, query_stats: DataFrame, level: int = 1) -> DataFrame:
    """The cached plan of each running statement (level 1) or of its whole
    batch (level 2) from the latest statistics not after the snapshot; a
    request whose plan is not cached keeps a marker instead of vanishing."""
    if level not in (1, 2):
        raise ValueError("level must be 1 or 2")
    main = one_row_per_session(processes).filter(~is_zero_handle(F.col("sql_handle")))
    asof = act.latest_snapshot_at(main, query_stats, "_qs_ts")
    keys = ["server", "_qs_ts", "sql_handle"] + (["stmt_start", "stmt_end"] if level == 1 else [])
    qs = query_stats.select(
        "server",
        F.col("snapshot_ts").alias("_qs_ts"),
        "sql_handle",
        F.col("start_offset").alias("stmt_start"),
        F.col("end_offset").alias("stmt_end"),
        "plan_handle",
        "plan_generation_num",
        "creation_time",
        "execution_count",
    )
    w = Window.partitionBy(*keys).orderBy(F.col("execution_count").desc(), F.col("plan_handle"))
    best = qs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        *keys, "plan_handle", "plan_generation_num", "creation_time"
    )
    j = main.join(asof, S, "left").join(best, keys, "left")
    return j.select(
        *SESSION,
        "sql_handle",
        "plan_handle",
        "plan_generation_num",
        F.col("creation_time").alias("plan_created"),
        F.when(F.col("plan_handle").isNull(), F.lit("not in cache"))
        .otherwise(F.lit("statement" if level == 1 else "batch"))
        .alias("plan_status"),
    )


def session_settings(processes: DataFrame) -> DataFrame:
    """Per session a record of how it is connected: client host and process,
    program, login, Windows domain and user, network address and login time.
    Option flags and isolation level are not in the thread snapshots."""
    main = one_row_per_session(processes)
    return main.select(
        *SESSION,
        F.struct(
            rtrim_blanks(F.col("host_name")).alias("host_name"),
            F.col("host_process").alias("host_process"),
            rtrim_blanks(F.col("program_name")).alias("program_name"),
            F.col("login_name"),
            F.col("nt_domain"),
            F.col("nt_username"),
            F.col("net_address"),
            F.col("login_time"),
            F.when(F.col("nt_domain").isNotNull(), "windows").otherwise("sql").alias("authentication"),
        ).alias("settings"),
    )

