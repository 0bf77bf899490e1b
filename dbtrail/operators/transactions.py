"""Open transactions: their age, the log they have written and whom they hold up.

The lock snapshots show every transaction in its ``DATABASE`` rows, one per
database it has touched.  Its begin time is NULL until it has written there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbtrail.functions.text import idiv, norm_status
from dbtrail.operators.blocking import blocked_session_counts
from dbtrail.operators.common import S, distinct_by_snapshot, whole_seconds

TRANSACTION = [*S, "transaction_id"]
RESOURCE_DATABASE = 32767  # hidden system database that every server has


def _begun(locks: DataFrame) -> DataFrame:
    """One row per session, transaction and database that it has written to."""
    rows = locks.filter((F.col("resource_type") == "DATABASE") & F.col("transaction_id").isNotNull() & F.col("begin_time").isNotNull())
    return distinct_by_snapshot(rows.select(*TRANSACTION, "session_id", "request_id", "database_id", "begin_time", "log_records", "log_bytes"))


def _minute(c: Column) -> Column:
    return F.try_make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))


def open_transactions(locks: DataFrame, database_catalog: DataFrame) -> DataFrame:
    """Begun transactions per session and database, oldest first.

    ``age_minutes`` counts the minute boundaries since the transaction began
    in that database.
    """
    names = database_catalog.dropDuplicates(["server", "database_id"]).select("server", "database_id", F.col("name").alias("database_name"))
    return (
        _begun(locks).filter(F.col("database_id") != RESOURCE_DATABASE).join(names, ["server", "database_id"], "left")
        .select(
            *S, "session_id", "transaction_id", "database_id", "database_name", "begin_time",
            F.timestamp_diff("MINUTE", _minute(F.col("begin_time")), _minute(F.col("snapshot_ts"))).alias("age_minutes"),
            "log_records", "log_bytes",
        )
        .orderBy(*S, "begin_time", "session_id", "database_id")
    )


def transaction_owners(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """(server, snapshot_ts, transaction_id, session_id, request_id): the request each transaction belongs to.

    A request owns the transactions it names and those of its session.  Where
    several requests do, the lowest request id wins, then the lowest session.
    Each way is a plain join on its own key.
    """
    held = transactions.select(*TRANSACTION, F.col("session_id").alias("_holder")).distinct()
    request = F.struct("request_id", "session_id").alias("owner")
    named = held.join(requests.filter("transaction_id IS NOT NULL"), TRANSACTION).select(*TRANSACTION, request)
    theirs = held.join(
        requests.select(*S, F.col("session_id").alias("_holder"), "session_id", "request_id").distinct(), [*S, "_holder"]
    ).select(*TRANSACTION, request)
    return named.unionByName(theirs).groupBy(*TRANSACTION).agg(F.min("owner").alias("owner")).select(*TRANSACTION, "owner.session_id", "owner.request_id")


def transaction_log_usage(transactions: DataFrame, requests: DataFrame, database_catalog: DataFrame) -> DataFrame:
    """Log written by each request's open transactions, per database.

    ``tran_log_writes`` lists the databases by name as ``name: records (n kB)``,
    ``tran_start_time`` is the earliest begin of all.  ``transactions`` are lock
    rows, ``requests`` have a session, a request and the transaction they run
    in or NULL.  A transaction counts once however many sessions show it.
    """
    begun = _begun(transactions).filter((F.col("database_id") < RESOURCE_DATABASE) & (F.col("begin_time") <= F.col("snapshot_ts")))
    once = begun.groupBy(*TRANSACTION, "database_id").agg(
        F.min("begin_time").alias("begin_time"), F.max("log_records").alias("records"), F.max("log_bytes").alias("bytes")
    )
    names = database_catalog.dropDuplicates(["server", "database_id"]).select("server", "database_id", F.col("name").alias("_name"))
    per_database = once.join(transaction_owners(begun, requests), TRANSACTION).groupBy(*S, "session_id", "request_id", "database_id").agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.min("begin_time").alias("begin_time"),
    ).join(names, ["server", "database_id"], "left")
    name = F.coalesce("_name", F.lit("(null)"))
    text = F.format_string("%s: %d (%d kB)", name, F.col("records"), idiv(F.col("bytes"), 1024))
    return per_database.groupBy(*S, "session_id", "request_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(name.alias("name"), "database_id", text.alias("text")))), lambda x: x.text), ", ").alias("tran_log_writes"),
        F.min("begin_time").alias("tran_start_time"),
        F.sum("records").alias("log_records"), F.sum("bytes").alias("log_bytes"),
    )


def transaction_impact(locks: DataFrame, processes: DataFrame) -> DataFrame:
    """Every begun transaction with its age, the log it has written, the locks
    its session holds, the sessions that one blocks, and whether it is idle."""
    session = [*S, "session_id"]
    once = distinct_by_snapshot(locks)
    is_database = F.col("resource_type") == "DATABASE"
    begun = once.filter(is_database & F.col("transaction_id").isNotNull() & F.col("begin_time").isNotNull()).groupBy(*session, "transaction_id").agg(
        F.min("begin_time").alias("begin_time"),
        F.count_distinct(F.when(F.col("database_id") != RESOURCE_DATABASE, F.col("database_id"))).alias("databases"),
        F.sum(F.coalesce("log_records", F.lit(0))).alias("log_records"), F.sum(F.coalesce("log_bytes", F.lit(0))).alias("log_bytes"),
    )
    held = once.filter(~is_database & (F.col("request_status") == "GRANT")).groupBy(*session).agg(F.count(F.lit(1)).alias("held_locks"))
    idle = processes.filter("ecid = 0").groupBy(*session).agg(F.bool_or(norm_status(F.col("status")) == "sleeping").alias("is_idle"))
    return (
        begun.join(held, session, "left").join(blocked_session_counts(processes), session, "left").join(idle, session, "left")
        .select(
            *session, "transaction_id", "begin_time", whole_seconds(F.col("begin_time"), F.col("snapshot_ts")).alias("age_seconds"),
            "databases", "log_records", "log_bytes", F.coalesce("held_locks", F.lit(0)).alias("held_locks"),
            F.coalesce("blocked_session_count", F.lit(0)).cast("long").alias("blocked_sessions"), F.coalesce("is_idle", F.lit(False)).alias("is_idle"),
        )
    )
