"""Backups: history, restore chains and freshness per database.

Log sequence numbers are ``decimal(25,0)``: they fit neither a long nor a
double.  All per-database logic is grouped by (server, database_name), so
work spreads over databases rather than over servers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbtrail.functions.text import idiv

DB = ["server", "database_name"]

# Backup type codes and their names.
BACKUP_TYPES = {"D": "Full", "I": "Differential", "L": "Transaction Log"}


def trunc_to_second(ts: Column) -> Column:
    """Drop the fraction of a second without any time-zone conversion."""
    return F.try_make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts).cast("decimal(8,6)")
    )


def backup_history(backups: DataFrame, media: DataFrame, database: str | None = None) -> DataFrame:
    """Each backup with its device, one row per device of a striped backup,
    newest first."""
    b = backups if database is None else backups.filter(F.col("database_name") == database)
    m = media.dropDuplicates(["server", "media_set_id", "family_sequence_number"])
    return (
        b.join(m, ["server", "media_set_id"])
        .select(
            "backup_set_id",
            "family_sequence_number",
            "server",
            "database_name",
            "type",
            "device",
            "start_time",
            "finish_time",
        )
        .orderBy(F.col("start_time").desc(), "backup_set_id", "family_sequence_number")
    )


def restore_chain(backups: DataFrame, media: DataFrame, include_spanning_log: bool = False) -> DataFrame:
    """Backups needed to restore each database to its latest point: the last
    full, the last differential taken on it, and the logs after that base.

    A log backup that started before the base and ends after it is left out
    by the LSN rule; ``include_spanning_log`` adds it, since a restore needs
    it to roll the base forward."""
    full = backups.filter(F.col("type") == "D").groupBy(*DB).agg(F.max("last_lsn").alias("_full"))
    diff = (
        backups.filter(F.col("type") == "I")
        .join(full, DB)
        .filter(F.col("first_lsn") >= F.col("_full"))
        .groupBy(*DB)
        .agg(F.max("last_lsn").alias("_diff"))
    )
    base = full.join(diff, DB, "left").withColumn("_base", F.coalesce("_diff", "_full"))
    after_base = F.col("first_lsn") >= F.col("_base")
    if include_spanning_log:
        after_base = after_base | ((F.col("first_lsn") < F.col("_base")) & (F.col("last_lsn") >= F.col("_base")))
    logs = (
        backups.filter(F.col("type") == "L")
        .join(base.select(*DB, "_base"), DB)
        .filter(after_base)
        .select(*DB, "last_lsn")
    )
    wanted = (
        base.select(*DB, F.col("_full").alias("last_lsn"))
        .unionByName(base.filter(F.col("_diff").isNotNull()).select(*DB, F.col("_diff").alias("last_lsn")))
        .unionByName(logs)
        .distinct()
    )
    chain = backups.join(wanted, [*DB, "last_lsn"], "left_semi")
    m = media.dropDuplicates(["server", "media_set_id", "family_sequence_number"])
    kind = F.create_map(*[F.lit(x) for kv in BACKUP_TYPES.items() for x in kv])
    seconds = F.timestamp_diff("SECOND", trunc_to_second(F.col("start_time")), trunc_to_second(F.col("finish_time")))
    return chain.join(m, ["server", "media_set_id"]).select(
        *DB,
        "backup_set_id",
        "device",
        F.try_element_at(kind, F.col("type")).alias("backup_type"),
        "recovery_model",
        idiv(F.col("backup_size"), 1_000_000).cast("bigint").alias("size_mb"),
        seconds.alias("seconds"),
        "start_time",
        "first_lsn",
        "last_lsn",
    )


def backup_freshness(database_catalog: DataFrame, backups: DataFrame, as_of: str) -> DataFrame:
    """Latest full, differential and log backup start of every database
    (tempdb and database snapshots excluded), and hours since the full."""
    dbs = database_catalog.filter(
        (F.col("database_id") != 2) & F.col("source_database_id").isNull()
    ).dropDuplicates(["server", "database_id"])
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    last = (
        backups.filter(F.col("start_time") <= cutoff)
        .groupBy("server", F.col("database_name").alias("name"))
        .agg(
            F.max(F.when(F.col("type") == "D", F.col("start_time"))).alias("last_full"),
            F.max(F.when(F.col("type") == "I", F.col("start_time"))).alias("last_diff"),
            F.max(F.when(F.col("type") == "L", F.col("start_time"))).alias("last_log"),
        )
    )
    return dbs.join(last, ["server", "name"], "left").select(
        "server",
        "database_id",
        "name",
        "recovery_model",
        "last_full",
        "last_diff",
        "last_log",
        F.timestamp_diff("HOUR", F.col("last_full"), cutoff).alias("hours_since_full"),
    )
