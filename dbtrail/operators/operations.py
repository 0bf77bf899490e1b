"""Fleet operations: settings, snapshot files, job schedules, deploy queues
and tempdb usage.

Expected inputs besides the telemetry tables:

* ``control``: server, subject, key, value (key NULL = the server's value)
* ``files``: server, path (a listing of snapshot folders)
* ``master_files``: server, database_id, physical_name
* ``job_schedules``: server, job_id, schedule_id, next_run_date, next_run_time
* ``schedules``: server, schedule_id, name, enabled, freq_type, freq_interval,
  freq_subday_type, freq_subday_interval, freq_relative_interval,
  freq_recurrence_factor, active_start_time, active_end_time
* ``categories``: server, category_id, name
* ``deploy_requests``: server, request_id, process, database_name, status,
  start_time, modified_time
* ``task_space`` / ``session_space``: server, snapshot_ts, session_id,
  [request_id,] user_alloc, internal_alloc, user_dealloc, internal_dealloc (pages)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbtrail.functions.text import idiv, rtrim_blanks
from dbtrail.operators.common import S
from dbtrail.operators.jobs import job_avg_duration

# Recurrence codes of agent schedules.
FREQ_TYPES = {1: "once", 4: "daily", 8: "weekly", 16: "monthly", 32: "monthly relative",
              64: "when agent starts", 128: "when idle"}
# Sub-day frequency units.
SUBDAY_TYPES = {1: "at the specified time", 2: "seconds", 4: "minutes", 8: "hours"}
# Weekday bits of a weekly schedule, Sunday first.
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def resolve_settings(entities: DataFrame, control: DataFrame, subject: str, default: str | None) -> DataFrame:
    """Each database's setting for ``subject``: its own override, else the
    server's value, else ``default``, with where the value came from."""
    rows = control.filter(F.col("subject") == subject)
    per_db = rows.filter(F.col("key").isNotNull()).select(
        "server", F.col("key").alias("database_name"), F.col("value").alias("_db_value")
    ).dropDuplicates(["server", "database_name"])
    per_server = rows.filter(F.col("key").isNull()).groupBy("server").agg(F.min("value").alias("_srv_value"))
    j = entities.select("server", "database_name").distinct().join(per_db, ["server", "database_name"], "left").join(
        per_server, "server", "left"
    )
    return j.select(
        "server",
        "database_name",
        F.lit(subject).alias("subject"),
        F.coalesce("_db_value", "_srv_value", F.lit(default)).alias("value"),
        F.when(F.col("_db_value").isNotNull(), "database").when(F.col("_srv_value").isNotNull(), "server")
        .otherwise("default").alias("source"),
    )


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)[\\/][^\\/]*$", 1)


def _file(path: Column) -> Column:
    return F.regexp_extract(path, r"([^\\/]*)$", 1)


def orphan_snapshot_files(
    files: DataFrame, databases: DataFrame, master_files: DataFrame, default_folder: str
) -> DataFrame:
    """Files in database-snapshot folders that belong to no live snapshot.
    A server with no snapshot is checked in ``default_folder``.  Files are
    keyed by (folder, name), so a name reused in another folder is not
    mistaken for a live file."""
    snaps = databases.filter(F.col("source_database_id").isNotNull()).select("server", "database_id")
    live = master_files.join(snaps, ["server", "database_id"], "left_semi").select(
        "server", _folder(F.col("physical_name")).alias("folder"), F.lower(_file(F.col("physical_name"))).alias("name")
    )
    folders = live.select("server", "folder").distinct()
    servers = files.select("server").distinct()
    defaults = servers.join(folders.select("server").distinct(), "server", "left_anti").select(
        "server", F.lit(default_folder.rstrip("\\/")).alias("folder")
    )
    listed = files.select("server", "path", _folder(F.col("path")).alias("folder"), F.lower(_file(F.col("path"))).alias("name"))
    return (
        listed.join(folders.unionByName(defaults), ["server", "folder"], "left_semi")
        .join(live, ["server", "folder", "name"], "left_anti")
        .select("server", "folder", "path")
    )


def _packed_time(hhmmss: Column) -> Column:
    return F.format_string("%02d:%02d:%02d", idiv(hhmmss, 10000), idiv(hhmmss % 10000, 100), hhmmss % 100)


def job_schedule_report(
    jobs: DataFrame,
    job_schedules: DataFrame,
    schedules: DataFrame,
    categories: DataFrame,
    job_history: DataFrame,
) -> DataFrame:
    """One row per job and schedule (jobs without a schedule kept): owner,
    category, enabled state, decoded recurrence, weekdays, sub-day interval,
    active times, next run and the mean run time."""
    days = F.filter(
        F.array(*[F.when((F.col("freq_interval").bitwiseAND(1 << i)) > 0, F.lit(d)) for i, d in enumerate(WEEKDAYS)]),
        lambda x: x.isNotNull(),
    )
    sched = schedules.select(
        "server", "schedule_id", F.col("name").alias("schedule_name"), F.col("enabled").alias("schedule_enabled"),
        F.coalesce(F.try_element_at(_map(FREQ_TYPES), F.col("freq_type")), F.col("freq_type").cast("string")).alias("recurrence"),
        F.when(F.col("freq_type") == 8, F.array_join(days, ", ")).alias("weekdays"),
        F.when(F.col("freq_subday_type") == 1, F.lit("once")).otherwise(
            F.concat_ws(" ", F.lit("every"), F.col("freq_subday_interval").cast("string"),
                        F.try_element_at(_map(SUBDAY_TYPES), F.col("freq_subday_type")))).alias("subday"),
        _packed_time(F.col("active_start_time")).alias("active_start"),
        _packed_time(F.col("active_end_time")).alias("active_end"),
    )
    links = job_schedules.select(
        "server", "job_id", "schedule_id",
        F.try_make_timestamp_ntz(idiv(F.col("next_run_date"), 10000).cast("int"), (idiv(F.col("next_run_date"), 100) % 100).cast("int"),
                                 (F.col("next_run_date") % 100).cast("int"), idiv(F.col("next_run_time"), 10000).cast("int"),
                                 (idiv(F.col("next_run_time"), 100) % 100).cast("int"),
                                 (F.col("next_run_time") % 100).cast("decimal(8,6)")).alias("next_run"),
    )
    cats = categories.select("server", "category_id", F.col("name").alias("category"))
    return (
        jobs.dropDuplicates(["server", "job_id"])
        .join(cats, ["server", "category_id"], "left")
        .join(links, ["server", "job_id"], "left")
        .join(sched, ["server", "schedule_id"], "left")
        .join(job_avg_duration(job_history).select("server", "job_id", "avg_duration_s"), ["server", "job_id"], "left")
        .select(
            "server", "job_id", rtrim_blanks(F.col("name")).alias("job_name"), "enabled", "owner_sid", "category",
            "schedule_name", "schedule_enabled", "recurrence", "weekdays", "subday", "active_start", "active_end",
            "next_run", "avg_duration_s",
        )
    )


def deploy_queue_status(deploy_requests: DataFrame, as_of: str) -> DataFrame:
    """Pending and in-work requests with elapsed minutes, beside the integer
    mean duration in minutes of all requests of the same process and
    database (an unfinished request counts up to ``as_of``)."""
    end = F.coalesce(F.col("modified_time"), F.lit(as_of).cast("timestamp_ntz"))
    minutes = F.timestamp_diff("MINUTE", F.col("start_time"), end)
    w = Window.partitionBy("server", "process", "database_name")
    with_avg = deploy_requests.withColumn("minutes", minutes).withColumn(
        "avg_minutes", idiv(F.sum("minutes").over(w), F.count(F.lit(1)).over(w))
    )
    open_ = with_avg.filter(F.lower(F.col("status")).isin("pending", "inwork", "in work", "in_work"))
    return open_.select(
        "server", "request_id", "process", "database_name", "status", "start_time",
        F.timestamp_diff("MINUTE", F.col("start_time"), F.lit(as_of).cast("timestamp_ntz")).alias("elapsed_minutes"),
        "avg_minutes",
    ).orderBy("server", F.col("elapsed_minutes").desc(), "request_id")


def tempdb_usage(requests: DataFrame, task_space: DataFrame, session_space: DataFrame) -> DataFrame:
    """Tempdb pages allocated (user + internal) and currently held (minus
    deallocations, not below 0) per request: from task space for awake
    requests and from session space otherwise; missing counts are 0."""
    def sums(df, keys):
        return df.groupBy(*keys).agg(
            F.sum(F.col("user_alloc") + F.col("internal_alloc")).alias("_alloc"),
            F.sum(F.col("user_dealloc") + F.col("internal_dealloc")).alias("_dealloc"),
        )

    tasks = sums(task_space, [*S, "session_id", "request_id"])
    sessions = sums(session_space, [*S, "session_id"]).withColumnsRenamed({"_alloc": "_s_alloc", "_dealloc": "_s_dealloc"})
    j = requests.join(tasks, [*S, "session_id", "request_id"], "left").join(sessions, [*S, "session_id"], "left")
    awake = F.col("request_id").isNotNull()
    alloc = F.coalesce(F.when(awake, F.col("_alloc")).otherwise(F.col("_s_alloc")), F.lit(0))
    dealloc = F.coalesce(F.when(awake, F.col("_dealloc")).otherwise(F.col("_s_dealloc")), F.lit(0))
    return j.select(
        *S, "session_id", "request_id", alloc.alias("tempdb_allocations"),
        F.greatest(alloc - dealloc, F.lit(0)).alias("tempdb_current"),
    )
