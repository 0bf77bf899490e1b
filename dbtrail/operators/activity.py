"""Session activity: what every session was doing in each snapshot.

These operators rebuild the steps of an activity report over exported thread
snapshots (``processes``): collapse thread rows, pick each request's
representative wait, filter sessions, pull in their blockers, attach
statement text, wait labels and historical runtimes, and diff against the
previous snapshot.  Rows are partitioned by the snapshot key once
(:func:`dbtrail.operators.common.distinct_by_snapshot`); every window here is
partitioned by that key or a finer one, so it runs inside that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbtrail.functions.chains import ancestor_pairs, blocker_walks
from dbtrail.functions.resources import page_class, page_resource, parallel_node
from dbtrail.functions.text import (
    add_active_statement,
    bmp_flag,
    idiv,
    is_zero_handle,
    norm_status,
    name_like,
    rtrim_blanks,
)
from dbtrail.operators.common import (
    S,
    blocker_of,
    distinct_by_snapshot,
    is_blocked,
    main_rows,
    whole_seconds,
)

# Session ids below this are system sessions.
FIRST_USER_SESSION = 51

# Program-name prefix of scheduled agent job steps.
AGENT_PROGRAM_PREFIX = "sqlagent - "


def collapse_threads(processes: DataFrame) -> DataFrame:
    """One row per request and distinct (wait type, resource, blocker).

    Wait time, CPU and I/O are the maxima of the group's threads; handle,
    login, memory and open transactions are the maxima over the request.
    """
    rows = distinct_by_snapshot(processes).withColumn(
        "blocker", blocker_of(F.col("session_id"), F.col("blocked"))
    )
    grouped = rows.groupBy(
        *S, "session_id", "request_id", "wait_type", "wait_resource", "blocker"
    ).agg(
        F.max("wait_time").alias("wait_time"),
        F.max("cpu").alias("cpu"),
        F.max("physical_io").alias("physical_io"),
        F.count(F.lit(1)).alias("threads"),
        F.max("sql_handle").alias("_sql_handle"),
        F.max("login_name").alias("_login_name"),
        F.max("memory_usage").alias("_memory_usage"),
        F.max("open_tran").alias("_open_tran"),
    )
    w = Window.partitionBy(*S, "session_id", "request_id")
    return grouped.select(
        *S,
        "session_id",
        "request_id",
        "wait_type",
        "wait_resource",
        "blocker",
        "wait_time",
        "cpu",
        "physical_io",
        "threads",
        F.max("_sql_handle").over(w).alias("sql_handle"),
        F.max("_login_name").over(w).alias("login_name"),
        F.max("_memory_usage").over(w).alias("memory_usage"),
        F.max("_open_tran").over(w).alias("open_tran"),
    )


def request_top_wait(processes: DataFrame) -> DataFrame:
    """One representative wait and blocker per request.

    Parallelism waits (CXPACKET) and zero-length waits are blanked; lock
    waits win, then the longest wait, then the highest blocker id.
    """
    rows = distinct_by_snapshot(processes)
    blank = (F.col("wait_type") == "CXPACKET") | F.coalesce(F.col("wait_time") == 0, F.lit(True))
    blank = F.coalesce(blank, F.lit(False))
    t = rows.select(
        *S,
        "session_id",
        "request_id",
        F.when(blank, F.lit(None).cast("string")).otherwise(F.col("wait_type")).alias("wait_type"),
        F.when(blank, F.lit(None).cast("string")).otherwise(F.col("wait_resource")).alias("wait_resource"),
        F.when(blank, F.lit(0).cast("bigint")).otherwise(F.col("wait_time")).alias("wait_time"),
        blocker_of(F.col("session_id"), F.col("blocked")).alias("blocking_session_id"),
    )
    is_lock = F.coalesce(F.col("wait_type").startswith("LCK_"), F.lit(False))
    w = Window.partitionBy(*S, "session_id", "request_id").orderBy(
        is_lock.desc(),
        F.col("wait_time").desc_nulls_last(),
        F.col("blocking_session_id").desc_nulls_last(),
        F.col("wait_type").asc_nulls_last(),
        F.col("wait_resource").asc_nulls_last(),
    )
    return t.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _pattern_match(col: Column, value) -> Column:
    return name_like(F.lower(col), str(value).lower())


def session_keep(
    include: dict | None = None,
    exclude: dict | None = None,
    show_sleeping: int = 1,
    show_system: bool = False,
    exclude_agent_jobs: bool = True,
) -> Column:
    """Row filter of :func:`session_filter` over main rows (with ``_db_name``
    when a filter names a database)."""
    status = norm_status(F.col("status"))
    program = F.col("program_name")
    sleeping = status == "sleeping"
    keep = F.lit(True) if show_system else F.col("host_process").isNotNull()
    if show_sleeping == 0:
        keep = keep & ~sleeping
    elif show_sleeping == 1:
        keep = keep & (~sleeping | (F.col("open_tran") > 0))
    if exclude_agent_jobs:
        keep = keep & (program.isNull() | ~F.lower(program).startswith(AGENT_PROGRAM_PREFIX))
    attrs = {
        "program": program,
        "login": F.col("login_name"),
        "host": F.col("host_name"),
        "database": F.col("_db_name"),
    }
    for flt, positive in ((include, True), (exclude, False)):
        for kind, value in (flt or {}).items():
            if kind == "session_id":
                cond = F.col("session_id") == int(value)
            elif kind in attrs:
                cond = _pattern_match(attrs[kind], value)
            else:
                raise ValueError(f"unknown filter {kind!r}")
            keep = keep & (F.coalesce(cond, F.lit(False)) if positive else ~F.coalesce(cond, F.lit(False)))
    return keep


def needs_database_names(include: dict | None, exclude: dict | None) -> bool:
    return any("database" in (f or {}) for f in (include, exclude))


def with_database_names(main: DataFrame, database_catalog: DataFrame) -> DataFrame:
    names = database_catalog.select("server", "database_id", F.col("name").alias("_db_name")).dropDuplicates(
        ["server", "database_id"]
    )
    return main.join(names, ["server", "database_id"], "left")


def session_filter(
    processes: DataFrame,
    include: dict | None = None,
    exclude: dict | None = None,
    show_sleeping: int = 1,
    show_system: bool = False,
    database_catalog: DataFrame | None = None,
    exclude_agent_jobs: bool = True,
) -> DataFrame:
    """User sessions for the activity report.

    By default system sessions (no host process) are dropped, sleeping
    sessions are kept only with an open transaction (``show_sleeping`` 0:
    none, 1: with an open transaction, 2: all) and agent job sessions are
    dropped.  ``include`` and ``exclude`` map one of ``session_id``,
    ``program``, ``login``, ``host`` or ``database`` (the last needs
    ``database_catalog``) to an id or a case-insensitive LIKE pattern; a row
    whose attribute is NULL is never removed by ``exclude``.
    """
    main = main_rows(processes)
    if database_catalog is not None and needs_database_names(include, exclude):
        main = with_database_names(main, database_catalog)
    keep = session_keep(include, exclude, show_sleeping, show_system, exclude_agent_jobs)
    return main.filter(keep).select(
        *S,
        "session_id",
        "request_id",
        norm_status(F.col("status")).alias("status"),
        "login_name",
        rtrim_blanks(F.col("program_name")).alias("program_name"),
    )


def include_blockers(processes: DataFrame, selected: DataFrame | None = None) -> DataFrame:
    """Selected sessions plus every session blocking them, transitively.

    ``selected`` defaults to :func:`session_filter`.  Blockers are found on
    the unfiltered snapshot, so a blocker the filter removed is still added.
    """
    main = main_rows(processes).select(*S, "session_id", "blocked")
    if selected is None:
        selected = session_filter(processes)
    selected = selected.select(*S, "session_id").distinct()
    edges = main.filter(is_blocked(F.col("session_id"), F.col("blocked"))).select(
        *S, "session_id", F.col("blocked").alias("blocker")
    )
    chains = blocker_walks(edges, S).join(selected, [*S, "session_id"], "left_semi")
    blockers = ancestor_pairs(chains, S).select(*S, F.col("ancestor").alias("session_id"))
    members = selected.unionByName(blockers).distinct().join(
        main.select(*S, "session_id"), [*S, "session_id"], "left_semi"
    )
    flagged = selected.withColumn("is_selected", F.lit(True))
    return members.join(flagged, [*S, "session_id"], "left").select(
        *S, "session_id", F.coalesce("is_selected", F.lit(False)).alias("is_selected")
    )


def snapshot_sequence(df: DataFrame) -> DataFrame:
    """Each server's distinct snapshots with the one just before.

    The window runs over the snapshot list (one row per collection), not
    over the sampled rows, so its size is set by the collection schedule
    rather than by how many sessions or counters a server has.
    """
    snaps = df.select(*S).distinct()
    w = Window.partitionBy("server").orderBy("snapshot_ts")
    return snaps.withColumn("prev_snapshot_ts", F.lag("snapshot_ts").over(w))


def request_deltas(processes: DataFrame) -> DataFrame:
    """CPU, I/O and memory change of each session since the server's previous
    snapshot; NULL when the session is not the same one (id and login time)
    or a counter went down."""
    main = main_rows(processes).select(
        *S, "session_id", "login_time", "cpu", "physical_io", "memory_usage"
    )
    seq = snapshot_sequence(processes)
    cur = main.join(seq, S)
    # a session recorded twice with different figures counts from the lowest
    before = F.min(F.struct("cpu", "physical_io", "memory_usage")).alias("_before")
    prev = main.groupBy("server", F.col("snapshot_ts").alias("prev_snapshot_ts"), "session_id", "login_time").agg(before).select(
        "server",
        "prev_snapshot_ts",
        "session_id",
        "login_time",
        F.col("_before.cpu").alias("_cpu"),
        F.col("_before.physical_io").alias("_io"),
        F.col("_before.memory_usage").alias("_mem"),
    )
    j = cur.join(prev, ["server", "prev_snapshot_ts", "session_id", "login_time"], "left")

    def delta(a, b):
        d = F.col(a) - F.col(b)
        return F.when(d >= 0, d)

    return j.select(
        *S,
        "session_id",
        delta("cpu", "_cpu").alias("cpu_delta"),
        delta("physical_io", "_io").alias("io_delta"),
        delta("memory_usage", "_mem").alias("memory_delta"),
        F.timestamp_diff("MILLISECOND", F.col("prev_snapshot_ts"), F.col("snapshot_ts")).alias("interval_ms"),
    )


def _texts(sql_text: DataFrame) -> DataFrame:
    """One batch text per handle, with its BMP flag computed once here."""
    return (
        sql_text.select("server", "sql_handle", "text", "database_id", "object_id")
        .dropDuplicates(["server", "sql_handle"])
        .withColumn("_bmp", bmp_flag(F.col("text")))
    )


def statement_text(processes: DataFrame, sql_text: DataFrame) -> DataFrame:
    """The statement each active session runs, cut from its batch text."""
    main = main_rows(processes).filter(~is_zero_handle(F.col("sql_handle")))
    j = main.join(_texts(sql_text), ["server", "sql_handle"], "left")
    j = add_active_statement(j, "text", "stmt_start", "stmt_end", "cmd", bmp="_bmp")
    return j.select(*S, "session_id", "sql_handle", "statement", "whole_batch")


def wait_labels(processes: DataFrame, database_catalog: DataFrame) -> DataFrame:
    """``(Nms)TYPE`` plus a suffix naming the page and its class, the
    parallel node, or nothing, for every waiting thread."""
    rows = distinct_by_snapshot(processes.filter(F.col("wait_type").isNotNull()))
    label = F.concat(F.lit("("), F.col("wait_time").cast("string"), F.lit("ms)"), F.col("wait_name"))
    return with_wait_names(rows, database_catalog).select(*S, "session_id", "ecid", label.alias("label"))


def with_wait_names(rows: DataFrame, database_catalog: DataFrame) -> DataFrame:
    """Add ``wait_name``: the wait type and what it waits on, if a page or a parallel node."""
    rows = rows.withColumn("_page", page_resource(F.col("wait_resource")))
    dbs = database_catalog.select(
        "server", F.col("database_id").alias("_db"), F.col("name").alias("_db_name")
    ).dropDuplicates(["server", "_db"])
    j = rows.withColumn("_db", F.col("_page.db")).join(dbs, ["server", "_db"], "left")
    wt = F.col("wait_type")
    is_page = wt.startswith("PAGELATCH_") | wt.startswith("PAGEIOLATCH_")
    page_suffix = F.concat(
        F.lit(":"),
        F.coalesce(F.col("_db_name"), F.col("_page.db").cast("string")),
        F.lit(":"),
        F.col("_page.file").cast("string"),
        F.lit("("),
        page_class(F.col("_page.page")),
        F.lit(")"),
    )
    node = parallel_node(F.col("wait_resource"))
    suffix = (
        F.when(is_page & F.col("_page").isNotNull(), page_suffix)
        .when(wt.isin("CXPACKET", "CXCONSUMER") & node.isNotNull(), F.concat(F.lit(":"), node))
        .otherwise(F.lit(""))
    )
    return j.select(*rows.columns[:-1], F.concat(wt, suffix).alias("wait_name"))


def latest_snapshot_at(events: DataFrame, marks: DataFrame, out: str) -> DataFrame:
    """For every (server, snapshot_ts) of ``events``, the latest snapshot of
    ``marks`` on the same server not after it (an as-of match on the two
    snapshot lists, by one window per server over those short lists)."""
    a = events.select(*S).distinct().withColumn("_kind", F.lit(1)).withColumn("_mark", F.lit(None).cast("timestamp_ntz"))
    b = marks.select(*S).distinct().withColumn("_kind", F.lit(0)).withColumn("_mark", F.col("snapshot_ts"))
    w = Window.partitionBy("server").orderBy("snapshot_ts", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    both = a.unionByName(b).withColumn(out, F.last("_mark", ignorenulls=True).over(w))
    return both.filter(F.col("_kind") == 1).select(*S, out)


def historical_avg_runtime(processes: DataFrame, query_stats: DataFrame) -> DataFrame:
    """Mean past runtime (whole ms) of the statement each session runs, from
    the latest cached statistics of the same statement."""
    main = main_rows(processes).filter(~is_zero_handle(F.col("sql_handle")))
    asof = latest_snapshot_at(main, query_stats, "_qs_ts")
    w = Window.partitionBy("server", "snapshot_ts", "sql_handle", "start_offset", "end_offset").orderBy(
        F.col("execution_count").desc(), F.col("plan_handle").asc()
    )
    best = (
        query_stats.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select(
            "server",
            F.col("snapshot_ts").alias("_qs_ts"),
            "sql_handle",
            F.col("start_offset").alias("stmt_start"),
            F.col("end_offset").alias("stmt_end"),
            "execution_count",
            "total_elapsed_time",
        )
    )
    j = main.join(asof, S, "left").join(
        best, ["server", "_qs_ts", "sql_handle", "stmt_start", "stmt_end"], "left"
    )
    avg = F.when(
        F.col("execution_count") > 0, idiv(idiv(F.col("total_elapsed_time"), F.col("execution_count")), 1000)
    )
    return j.select(*S, "session_id", avg.cast("bigint").alias("avg_elapsed_ms"))


def session_wait_resources(processes: DataFrame, exclude_prefixes=("exchangeEvent",)) -> DataFrame:
    """Per session, distinct non-empty wait resources as ``(a),(b)``."""
    rows = distinct_by_snapshot(processes.select(*S, "session_id", "wait_resource"))
    keep = F.col("wait_resource").isNotNull() & (F.col("wait_resource") != "")
    for p in exclude_prefixes:
        keep = keep & ~F.col("wait_resource").startswith(p)
    return rows.filter(keep).groupBy(*S, "session_id").agg(
        F.array_join(
            F.array_sort(F.collect_set(F.concat(F.lit("("), "wait_resource", F.lit(")")))), ","
        ).alias("wait_resources")
    )


def running_requests(processes: DataFrame, sql_text: DataFrame) -> DataFrame:
    """Requests of running user sessions: threads, elapsed seconds, statement
    and waited-on resources, long parallel work first and WAITFOR last.

    Thread counts and resource lists are windows over the session inside the
    one partitioning by snapshot, so the thread rows are shuffled once."""
    rows = distinct_by_snapshot(processes)
    per_session = Window.partitionBy(*S, "session_id")
    res = F.when(
        (F.col("wait_resource") != "") & ~F.col("wait_resource").startswith("exchangeEvent"),
        F.concat(F.lit("("), F.col("wait_resource"), F.lit(")")),
    )
    rows = rows.withColumn("threads", F.size(F.collect_set("ecid").over(per_session)).cast("int")).withColumn(
        "_res", F.array_sort(F.collect_set(res).over(per_session))
    )
    status = norm_status(F.col("status"))
    req = rows.filter(
        (F.col("ecid") == 0) & (F.col("session_id") >= FIRST_USER_SESSION) & ~status.isin("sleeping", "background")
    )
    j = (
        req.join(_texts(sql_text).select("server", "sql_handle", "text", "_bmp"), ["server", "sql_handle"], "left")
        .withColumn("seconds", whole_seconds(F.col("last_batch"), F.col("snapshot_ts")))
        .withColumn("wait_resources", F.when(F.size("_res") > 0, F.array_join("_res", ",")))
    )
    j = add_active_statement(j, "text", "stmt_start", "stmt_end", "cmd", bmp="_bmp")
    j = j.withColumn("statement", F.when(~is_zero_handle(F.col("sql_handle")), F.col("statement")))
    is_waitfor = F.coalesce(F.upper(F.trim(F.col("cmd"))) == "WAITFOR", F.lit(False))
    w = Window.partitionBy(*S).orderBy(
        is_waitfor.asc(),
        F.col("threads").desc(),
        F.col("seconds").desc(),
        F.col("session_id").asc(),
    )
    return j.select(
        *S,
        "session_id",
        "threads",
        "seconds",
        "statement",
        "wait_resources",
        F.row_number().over(w).alias("position"),
    )


_JOB_STEP = r"Job 0x([0-9A-Fa-f]{32}) : Step (\d+)"


def job_id_from_hex(hex32):
    """Job GUID text from the 32 hex digits of a job id in a program name.

    The first three GUID groups are stored little-endian, so bytes 4-1, 6-5
    and 8-7 are reversed; bytes 9-16 keep their order.
    """
    return F.upper(
        F.regexp_replace(
            hex32,
            r"^(..)(..)(..)(..)(..)(..)(..)(..)(....)(.{12})$",
            "$4$3$2$1-$6$5-$8$7-$9-$10",
        )
    )


def agent_job_sessions(processes: DataFrame, jobs: DataFrame) -> DataFrame:
    """Sessions run by scheduled agent jobs, with job id, step and name."""
    main = main_rows(processes).filter(F.col("program_name").rlike(_JOB_STEP))
    t = main.select(
        *S,
        "session_id",
        job_id_from_hex(F.regexp_extract("program_name", _JOB_STEP, 1)).alias("job_id"),
        F.regexp_extract("program_name", _JOB_STEP, 2).try_cast("int").alias("step_id"),
    )
    names = jobs.select("server", "job_id", F.col("name").alias("job_name")).dropDuplicates(["server", "job_id"])
    return t.join(names, ["server", "job_id"], "left").select(
        *S, "session_id", "job_id", "step_id", "job_name"
    )


def tempdb_contention(processes: DataFrame) -> DataFrame:
    """Page-latch waits on tempdb pages, classed PFS, GAM, SGAM or Other."""
    rows = distinct_by_snapshot(processes.filter(F.col("wait_type").startswith("PAGELATCH_")))
    rows = rows.withColumn("_page", page_resource(F.col("wait_resource"))).filter(F.col("_page.db") == 2)
    return rows.select(
        *S,
        "session_id",
        "ecid",
        "wait_type",
        "wait_time",
        "wait_resource",
        F.col("_page.file").alias("file_id"),
        F.col("_page.page").alias("page_id"),
        page_class(F.col("_page.page"), full=False).alias("page_class"),
    )


def lock_wait_quantiles(processes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of lock waits per server.

    ``percentile_approx`` keeps a mergeable sketch per partition, so a server
    with a third of all rows is still summarised map-side; the rank error is
    at most ``1/accuracy`` of the count.
    """
    rows = distinct_by_snapshot(
        processes.filter(F.col("wait_type").startswith("LCK_M_") & F.col("wait_time").isNotNull())
    )
    q = F.percentile_approx("wait_time", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("server").agg(F.count(F.lit(1)).alias("waits"), q.alias("_q")).select(
        "server",
        "waits",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p95"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )
