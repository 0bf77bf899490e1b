"""Backup, job and event-log jobs over a telemetry folder: (spark, root) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbtrail.operators import backups, events, jobs
from dbtrail.sources.telemetry import read_event_log, read_table

# Instant the week's reports are computed for: the end of the collection week.
AS_OF = "2026-03-09 00:00:00"


def backup_history(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Each backup with its device, one row per device of a striped backup, newest
    first."""
    return backups.backup_history(read_table(spark, root, "backups"), read_table(spark, root, "media"), database)


def restore_chain(spark: SparkSession, root: str) -> DataFrame:
    """Backups needed to restore each database to its latest point: the last full, the
    last differential taken on it, and the logs after that base."""
    return backups.restore_chain(read_table(spark, root, "backups"), read_table(spark, root, "media"))


def backup_freshness(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Latest full, differential and log backup start of every database (tempdb and
    database snapshots excluded), and hours since the full."""
    return backups.backup_freshness(
        read_table(spark, root, "database_catalog"), read_table(spark, root, "backups"), as_of
    )


def job_avg_duration(spark: SparkSession, root: str) -> DataFrame:
    """Mean run time in seconds of every job over its outcome rows."""
    return jobs.job_avg_duration(read_table(spark, root, "job_history"))


def recent_job_failures(
    spark: SparkSession, root: str, pattern: str = "purge", as_of: str = AS_OF, days: int = 2
) -> DataFrame:
    """Jobs whose name contains ``pattern`` (case-insensitive) that failed after ``as_of
    - days`` and up to ``as_of``: count and latest failure."""
    return jobs.recent_job_failures(
        read_table(spark, root, "job_history"), read_table(spark, root, "jobs"), pattern, as_of, days
    )


def job_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily runs, failures, retries, cancellations and failed steps per job."""
    return jobs.job_failure_rates(read_table(spark, root, "job_history"), read_table(spark, root, "jobs"))


def fleet_job_status_check(
    spark: SparkSession, root: str, job_like: str = "sync", exclude_like: str = "west"
) -> DataFrame:
    """Recent failures of the matching jobs on the servers in scope, read from one scan
    of the fleet's job history."""
    return jobs.fleet_job_status_check(
        read_table(spark, root, "job_history"), read_table(spark, root, "jobs"), job_like, exclude_like, AS_OF
    )


def event_log_scan(spark: SparkSession, root: str, event_name: str = "error_reported") -> DataFrame:
    """Events of one name from every rollover file ``event_log*.parquet``."""
    return events.event_log_scan(read_event_log(spark, f"{root.rstrip('/')}/event_log*.parquet", event_name), event_name)


def deadlock_events(spark: SparkSession, root: str, tz: str = events.DEFAULT_TZ) -> DataFrame:
    """Every recorded deadlock with UTC and local time and its raw graph."""
    return events.deadlock_events(read_table(spark, root, "event_log"), tz)


def failover_history(spark: SparkSession, root: str, tz: str = events.DEFAULT_TZ) -> DataFrame:
    """Replica state changes, newest first."""
    return events.failover_history(read_table(spark, root, "event_log"), tz)


def replica_roles(spark: SparkSession, root: str) -> DataFrame:
    """Each replica's latest known state per availability group, from the state-change
    events (the replica name is the server it runs on)."""
    return events.replica_roles(read_table(spark, root, "event_log"))
