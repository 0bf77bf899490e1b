"""Who blocks whom: live blocking graphs and the recorded blocking history.

Everything here is keyed by the snapshot (server, snapshot_ts): session ids
are only meaningful inside one snapshot, and a snapshot's graph is small, so
the data is hash-partitioned on that key once and graph work stays local to
a partition.  Reports over the history aggregate per server afterwards, on
rows that are already reduced to one per chain member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbtrail.functions.chains import ancestor_pairs, blocker_walks
from dbtrail.functions.resources import parse_lock_description
from dbtrail.functions.text import add_recorded_statement, bmp_flag, norm_status, rtrim_blanks
from dbtrail.operators.locks import name_objects
from dbtrail.operators.common import (
    S,
    blocker_of,
    dense_rank_global,
    distinct_by_snapshot,
    is_blocked,
    main_rows,
    number_in_steps,
    whole_seconds,
)

# Longest statement the blocking recorder keeps, in UTF-16 units.
RECORDED_STATEMENT_MAX = 8000

# Gap between recorded minutes that still counts as the same blocking run.
EPISODE_GAP_SECONDS = 150


# --------------------------------------------------------------------------
# Live snapshots (processes)
# --------------------------------------------------------------------------


def _edges(main: DataFrame) -> DataFrame:
    """(S, session_id, blocker) for every blocked main row."""
    return main.filter(is_blocked(F.col("session_id"), F.col("blocked"))).select(
        *S, "session_id", F.col("blocked").alias("blocker")
    )


def _named_blockers(main: DataFrame) -> DataFrame:
    """Add ``_named``: the sessions named as blocker by another main row of
    the same snapshot.  A window over the snapshot key runs inside the
    existing partitioning, instead of a self-join that would shuffle again;
    the set is bounded by the sessions of one snapshot."""
    blocker = F.when(is_blocked(F.col("session_id"), F.col("blocked")), F.col("blocked"))
    return main.withColumn("_named", F.collect_set(blocker).over(Window.partitionBy(*S)))


def _counts(main: DataFrame) -> DataFrame:
    pairs = ancestor_pairs(blocker_walks(_edges(main), S), S)
    return pairs.groupBy(*S, F.col("ancestor").alias("session_id")).agg(
        F.count(F.lit(1)).cast("int").alias("blocked_session_count")
    )


def blocked_session_counts(processes: DataFrame) -> DataFrame:
    """Per session and snapshot, how many other sessions it blocks, directly
    or through chains.  Cycle members count each other but never themselves;
    sessions blocking nobody get 0."""
    main = main_rows(processes).select(*S, "session_id", "blocked")
    return (
        main.select(*S, "session_id")
        .distinct()
        .join(_counts(main), [*S, "session_id"], "left")
        .select(*S, "session_id", F.coalesce("blocked_session_count", F.lit(0)).alias("blocked_session_count"))
    )


def fleet_top_blockers(processes: DataFrame) -> DataFrame:
    """Sessions that block at least one other, ranked across the whole fleet
    by how many sessions they block (ties share a rank)."""
    main = main_rows(processes).select(*S, "session_id", "blocked", "login_name", "program_name")
    who = main.groupBy(*S, "session_id").agg(
        F.min("login_name").alias("login_name"), F.min(rtrim_blanks(F.col("program_name"))).alias("program_name")
    )
    counts = _counts(main).join(who, [*S, "session_id"])
    ranked = dense_rank_global(counts, "blocked_session_count")
    return ranked.select(
        *S, "session_id", "blocked_session_count", "login_name", "program_name", "rank"
    )


def root_blockers(processes: DataFrame) -> DataFrame:
    """Sessions that block others and are not blocked, with a diagnosis."""
    main = _named_blockers(main_rows(processes))
    direct = _edges(main).groupBy(*S, F.col("blocker").alias("session_id")).agg(
        F.countDistinct("session_id").cast("int").alias("blocked_direct")
    )
    status = norm_status(F.col("status"))
    roots = main.filter(~is_blocked(F.col("session_id"), F.col("blocked")) & F.array_contains("_named", F.col("session_id")))
    roots = roots.join(direct, [*S, "session_id"])
    diagnosis = (
        F.when(status == "sleeping", "no request")
        .when(F.col("wait_type").isNotNull(), "waiting")
        .when(status == "runnable", "runnable")
        .when(status == "suspended", "suspended")
        .otherwise("other")
    )
    return roots.select(
        *S,
        "session_id",
        status.alias("status"),
        "login_name",
        "host_name",
        "login_time",
        "blocked_direct",
        diagnosis.alias("diagnosis"),
    )


def blocker_frequency(processes: DataFrame) -> DataFrame:
    """Rows involved in blocking per command, most frequent first.  A NULL
    command forms its own group and shows 0, as ``count(cmd)`` does."""
    main = _named_blockers(main_rows(processes))
    involved = main.filter(
        is_blocked(F.col("session_id"), F.col("blocked")) | F.array_contains("_named", F.col("session_id"))
    )
    return (
        involved.groupBy("cmd")
        .agg(F.count("cmd").alias("recorded"))
        .orderBy(F.col("recorded").desc(), F.col("cmd").asc_nulls_last())
    )


def blocking_capture(
    processes: DataFrame, sql_text: DataFrame, database_catalog: DataFrame
) -> DataFrame:
    """Blocking-history rows for every snapshot: each session that blocks or
    is blocked, with its running statement cut to the recorder's limit.

    All thread rows are de-duplicated under one partitioning by snapshot;
    the thread count and the set of named blockers are windows inside it."""
    rows = distinct_by_snapshot(processes).withColumn(
        "thread_count", F.size(F.collect_set("ecid").over(Window.partitionBy(*S, "session_id"))).cast("int")
    )
    main = _named_blockers(rows.filter(F.col("ecid") == 0)).withColumn(
        "blocker", blocker_of(F.col("session_id"), F.col("blocked"))
    )
    involved = main.filter((F.col("blocker") > 0) | F.array_contains("_named", F.col("session_id")))
    dbs = database_catalog.select(
        "server", F.col("database_id"), F.col("name").alias("database_name")
    ).dropDuplicates(["server", "database_id"])
    texts = sql_text.select("server", "sql_handle", "text").dropDuplicates(["server", "sql_handle"]).withColumn(
        "_bmp", bmp_flag(F.col("text"))
    )
    status = norm_status(F.col("status"))
    out = involved.join(dbs, ["server", "database_id"], "left").join(texts, ["server", "sql_handle"], "left")
    out = add_recorded_statement(
        out, "text", "stmt_start", "stmt_end", "sql_statement", RECORDED_STATEMENT_MAX, bmp="_bmp"
    )
    return out.select(
        *S,
        "session_id",
        F.col("blocker").alias("blocker_session_id"),
        status.alias("session_status"),
        "database_name",
        rtrim_blanks(F.col("login_name")).alias("login_name"),
        rtrim_blanks(F.col("host_name")).alias("host_name"),
        rtrim_blanks(F.col("program_name")).alias("program_name"),
        "wait_type",
        "wait_time",
        "thread_count",
        (status != "sleeping").alias("has_running_request"),
        "sql_statement",
    )


def wait_resource_list(processes: DataFrame) -> DataFrame:
    """Per session, the resources its threads wait on as ``(a),(b)``, without
    parallel-exchange and dataset-parent entries."""
    rows = distinct_by_snapshot(processes.select(*S, "session_id", "wait_resource"))
    keep = (
        rows.filter(
            F.col("wait_resource").isNotNull()
            & (F.col("wait_resource") != "")
            & ~F.col("wait_resource").startswith("exchangeEvent id=")
            & ~F.col("wait_resource").startswith("ACCESS_METHODS_DATASET_PARENT")
        )
    )
    return keep.groupBy(*S, "session_id").agg(
        F.array_join(
            F.array_sort(F.collect_set(F.concat(F.lit("("), "wait_resource", F.lit(")")))), ","
        ).alias("wait_resources")
    )


# --------------------------------------------------------------------------
# Recorded history (blocking_history)
# --------------------------------------------------------------------------


def _history(history: DataFrame, start=None, end=None) -> DataFrame:
    if start is not None:
        history = history.filter(F.col("snapshot_ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        history = history.filter(F.col("snapshot_ts") <= F.lit(end).cast("timestamp_ntz"))
    return distinct_by_snapshot(history)


def _chosen_rows(history: DataFrame) -> DataFrame:
    """One row per session and sample: the one with the lowest database name.

    An idle session holding transactions in several databases is recorded
    once per database; remaining ties are broken on the other columns so
    the choice is deterministic.
    """
    w = Window.partitionBy(*S, "session_id").orderBy(
        F.col("database_name").asc_nulls_last(),
        F.col("blocker_session_id").asc_nulls_last(),
        F.col("request_id").asc_nulls_last(),
        F.col("transaction_id").asc_nulls_last(),
        F.col("sql_statement").asc_nulls_last(),
        F.col("wait_resources").asc_nulls_last(),
        F.col("wait_time").asc_nulls_last(),
        F.col("login_name").asc_nulls_last(),
    )
    return history.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def chain_members(history: DataFrame, start=None, end=None, idle_roots: bool = True) -> DataFrame:
    """Every blocked session paired with the root at the top of its chain.

    Roots are sessions with a row that has blocker 0 (a request) or NULL (an
    idle session holding a transaction).  All rows of a session count as
    edges; its other columns come from the chosen row.  A pure cycle has no root.  Besides the
    published columns this carries ``root_login`` for per-login reports.
    With ``idle_roots=False`` only request roots (blocker 0) start a chain,
    so chains under an idle session holding a transaction are not walked.
    """
    rows = _history(history, start, end)
    chosen = _chosen_rows(rows)
    edges = rows.filter(is_blocked(F.col("session_id"), F.col("blocker_session_id"))).select(
        *S, "session_id", F.col("blocker_session_id").alias("blocker")
    )
    chains = ancestor_pairs(blocker_walks(edges, S), S).select(
        *S, "session_id", F.col("ancestor").alias("root_session_id"), "depth"
    )
    is_root = F.col("blocker_session_id") == 0
    if idle_roots:
        is_root = is_root | F.col("blocker_session_id").isNull()
    roots = chosen.join(rows.filter(is_root).select(*S, "session_id").distinct(), [*S, "session_id"]).select(
        *S,
        F.col("session_id").alias("root_session_id"),
        F.col("database_name").alias("root_database_name"),
        F.col("sql_statement").alias("root_statement"),
        F.col("login_name").alias("root_login"),
    )
    members = chosen.select(
        *S, "session_id", "database_name", "sql_statement", "wait_time", "wait_resources"
    )
    return (
        chains.join(roots, [*S, "root_session_id"])
        .join(members, [*S, "session_id"])
        .select(
            *S,
            "root_session_id",
            "session_id",
            "depth",
            "root_database_name",
            "root_statement",
            "database_name",
            "sql_statement",
            "wait_time",
            "wait_resources",
            "root_login",
        )
    )


def blocking_chains(history: DataFrame, start=None, end=None, idle_roots: bool = True) -> DataFrame:
    """Walk each recorded sample from its roots; pair every blocked descendant
    with the root's database and statement.  Bounds are inclusive."""
    return chain_members(history, start, end, idle_roots).drop("root_login")


def blocking_pairs(history: DataFrame) -> DataFrame:
    """Root/blocked statement pairs ranked per server by how often they were
    seen, with total wait and the smallest resource as representative."""
    rows = chain_members(history).filter(
        F.col("wait_time").isNotNull() & F.col("wait_resources").isNotNull()
    )
    groups = rows.groupBy(
        "server", "root_database_name", "root_statement", F.col("sql_statement").alias("blocked_statement")
    ).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("wait_time").alias("total_wait_ms"),
        F.min("wait_resources").alias("resource"),
    )
    order = [
        F.col("samples").desc(),
        F.col("total_wait_ms").desc(),
        F.col("root_statement").asc_nulls_first(),
        F.col("blocked_statement").asc_nulls_first(),
        F.col("root_database_name").asc_nulls_first(),
    ]
    # most pairs are seen once or twice, so these are parted by the magnitude of their wait
    magnitude = F.floor(F.log2(F.greatest(F.col("total_wait_ms"), F.lit(0)) + 1) * 8)
    ranked = number_in_steps(groups, ["server"], [-F.col("samples"), -magnitude], order)
    return ranked.select(*groups.columns, "rank")


def blocking_impact_by_login(history: DataFrame) -> DataFrame:
    """Root-blocker logins per server by blocked samples and wait caused."""
    rows = chain_members(history)
    return rows.groupBy("server", "root_login").agg(
        F.count(F.lit(1)).alias("blocked_samples"),
        F.countDistinct("snapshot_ts", "session_id").alias("blocked_sessions"),
        F.sum(F.coalesce("wait_time", F.lit(0))).alias("total_wait_ms"),
    )


def blocking_resource_parse(history: DataFrame) -> DataFrame:
    """Lock kind and ids parsed from recorded wait-resource descriptions."""
    rows = history.filter(F.col("wait_resources").isNotNull()).select(
        *S, "session_id", "database_name", "wait_resources"
    ).distinct()
    return rows.select("*", *parse_lock_description(F.col("wait_resources")))


def _blocked_snapshots(history: DataFrame) -> DataFrame:
    """(server, snapshot_ts, blocked) for samples with at least one blocked row.

    This reduces the history to one row per recorded minute before any
    per-server ordering, so the later windows see at most one row per
    sample however many sessions were blocked.
    """
    rows = _history(history).filter(is_blocked(F.col("session_id"), F.col("blocker_session_id")))
    return rows.groupBy(*S).agg(F.countDistinct("session_id").cast("int").alias("blocked"))


def _runs(snaps: DataFrame, gap_seconds: int, run_col: str) -> DataFrame:
    """Number gap-separated runs of samples per server (gaps and islands)."""
    w = Window.partitionBy("server").orderBy("snapshot_ts")
    gap = F.timestamp_diff("MICROSECOND", F.lag("snapshot_ts").over(w), F.col("snapshot_ts"))
    starts = F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    return snaps.withColumn("_start", starts).withColumn(
        run_col, F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_start")


def blocking_episodes(history: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Runs of recorded minutes with blocking per server: start, end, peak
    blocked sessions and duration in whole seconds."""
    snaps = _runs(_blocked_snapshots(history), gap_seconds, "_episode")
    return (
        snaps.groupBy("server", "_episode")
        .agg(
            F.min("snapshot_ts").alias("block_start_time"),
            F.max("snapshot_ts").alias("block_end_time"),
            F.max("blocked").alias("sessions_blocked"),
        )
        .select(
            "server",
            "block_start_time",
            "block_end_time",
            "sessions_blocked",
            whole_seconds(F.col("block_start_time"), F.col("block_end_time")).alias("time_blocked_secs"),
        )
    )


def session_blocking_episodes(history: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """When each session, with its host and program, became blocked, for how
    long, when that was last seen, and by how many different sessions."""
    who = ["server", "session_id", "host_name", "program_name"]
    rows = history.filter(is_blocked(F.col("session_id"), F.col("blocker_session_id"))).select(*who, "snapshot_ts", "blocker_session_id").distinct()
    in_time = Window.partitionBy(*who).orderBy("snapshot_ts")
    gap = F.timestamp_diff("MICROSECOND", F.lag("snapshot_ts").over(in_time), F.col("snapshot_ts"))
    opens = rows.withColumn("_opens", (gap.isNull() | (gap > gap_seconds * 1_000_000)).cast("int"))
    episodes = opens.withColumn("_episode", F.sum("_opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return episodes.groupBy(*who, "_episode").agg(
        F.min("snapshot_ts").alias("block_start_time"), F.max("snapshot_ts").alias("last_updated"),
        F.count_distinct("snapshot_ts").alias("samples"), F.count_distinct("blocker_session_id").alias("blockers"),
    ).select(*who, "block_start_time", "last_updated", whole_seconds(F.col("block_start_time"), F.col("last_updated")).alias("time_blocked_secs"), "samples", "blockers")


def blocking_alerts(
    history: DataFrame,
    point: int = 20,
    continuous: int = 10,
    duration_minutes: int = 5,
    gap_seconds: int = EPISODE_GAP_SECONDS,
) -> DataFrame:
    """Flag samples with at least ``point`` blocked sessions, or at least
    ``continuous`` sustained for ``duration_minutes`` in a row."""
    snaps = _blocked_snapshots(history)
    high = _runs(snaps.filter(F.col("blocked") >= continuous), gap_seconds, "_run")
    run_start = F.min("snapshot_ts").over(Window.partitionBy("server", "_run"))
    high = high.withColumn(
        "continuous_alert",
        F.col("snapshot_ts") >= run_start + F.expr(f"INTERVAL {int(duration_minutes)} MINUTES"),
    ).select(*S, "continuous_alert")
    return snaps.join(high, S, "left").select(
        *S,
        F.col("blocked").alias("blocked_sessions"),
        (F.col("blocked") >= point).alias("point_alert"),
        F.coalesce("continuous_alert", F.lit(False)).alias("continuous_alert"),
    )


def blocking_report(history: DataFrame, database_catalog: DataFrame, objects: DataFrame, start=None, end=None) -> DataFrame:
    """Readable report per blocked session and sample: its blocker and root,
    the wait resource resolved to lock kind, database, object, heap or
    index, file and page, the resource as ``database.schema.object``, both
    statements and the wait."""
    chosen = _chosen_rows(_history(history, start, end))
    members = chain_members(history, start, end)
    blocked = chosen.select(
        *S,
        "session_id",
        F.col("blocker_session_id"),
        "wait_type",
        F.col("login_name").alias("login_name"),
        F.col("program_name").alias("program_name"),
        F.col("object_id").cast("bigint").alias("recorded_object_id"),
    )
    parsed = members.select("*", *parse_lock_description(F.col("wait_resources")))
    # Key, page and row locks name a heap, index or page; outside tempdb the
    # object that the recorder stored for the sample stands in for unknown ones.
    out = parsed.join(blocked, [*S, "session_id"]).withColumnsRenamed({"dbid": "database_id", "database_name": "_session_database"})
    out = out.withColumn(
        "recorded_object_id", F.when(F.coalesce(F.col("database_id"), F.lit(0)) != 2, F.col("recorded_object_id"))
    )
    out = name_objects(out, database_catalog, objects, "recorded_object_id")
    database = F.col("database_name")
    label = (
        F.when(F.col("database_id") == 2, F.lit("tempdb"))
        .when(F.col("object_name").isNotNull(), F.concat_ws(".", database, "schema_name", "object_name"))
        .when(F.col("object_id").isNotNull(), F.concat_ws(".", database, F.col("object_id").cast("string")))
        .when(F.col("hobt_id").isNotNull(), F.concat_ws(".", database, F.concat(F.lit("hobt:"), F.col("hobt_id").cast("string"))))
        .when(F.col("page_id").isNotNull(), F.concat_ws(":", database, F.col("file_id").cast("string"), F.col("page_id").cast("string")))
        .when(F.col("subresource").isNotNull(), F.concat(F.lit("["), F.col("subresource"), F.lit("]")))
        .otherwise(F.lit("n/a"))
    )
    return out.select(
        *S,
        "session_id",
        "blocker_session_id",
        "root_session_id",
        "depth",
        "login_name",
        "program_name",
        "wait_type",
        "wait_time",
        "lock_kind",
        F.coalesce(database, F.col("_session_database")).alias("database_name"),
        "schema_name",
        "object_name",
        "object_id",
        "index_id",
        "hobt_id",
        "file_id",
        "page_id",
        "subresource",
        label.alias("resource"),
        F.coalesce(F.col("sql_statement"), F.lit("")).alias("sql_statement"),
        F.coalesce(F.col("root_statement"), F.lit("")).alias("root_statement"),
    )
