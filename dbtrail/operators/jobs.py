"""Scheduled agent jobs: durations, failures and fleet-wide status checks.

The job log packs dates as ``YYYYMMDD`` and times and durations as
``HHMMSS`` integers; they are decoded with integer arithmetic and
``try_make_timestamp_ntz`` so a malformed value gives NULL instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbtrail.functions.numeric import ratio_half_up
from dbtrail.functions.text import idiv, rtrim_blanks

JOB = ["server", "job_id"]

# run_status codes of the job log.
FAILED, SUCCEEDED, RETRY, CANCELLED = 0, 1, 2, 3


def packed_seconds(hhmmss: Column) -> Column:
    """Seconds of an ``HHMMSS`` packed duration (hours may exceed 99)."""
    return idiv(hhmmss, 10000) * 3600 + idiv(hhmmss % 10000, 100) * 60 + hhmmss % 100


def packed_timestamp(run_date: Column, run_time: Column) -> Column:
    """Timestamp of ``YYYYMMDD`` and ``HHMMSS`` integers (NULL if invalid)."""
    return F.try_make_timestamp_ntz(
        idiv(run_date, 10000).cast("int"),
        (idiv(run_date, 100) % 100).cast("int"),
        (run_date % 100).cast("int"),
        idiv(run_time, 10000).cast("int"),
        (idiv(run_time, 100) % 100).cast("int"),
        (run_time % 100).cast("decimal(8,6)"),
    )


def packed_date(run_date: Column) -> Column:
    return F.to_date(packed_timestamp(run_date, F.lit(0)))


def _outcomes(job_history: DataFrame) -> DataFrame:
    return job_history.filter(F.col("step_id") == 0).dropDuplicates(["server", "instance_id"])


def job_avg_duration(job_history: DataFrame) -> DataFrame:
    """Mean run time in seconds of every job over its outcome rows."""
    o = _outcomes(job_history)
    return o.groupBy(*JOB).agg(
        F.count(F.lit(1)).alias("runs"), F.sum(packed_seconds(F.col("run_duration"))).alias("_total")
    ).select(*JOB, "runs", ratio_half_up(F.col("_total"), F.col("runs"), 2, 18).alias("avg_duration_s"))


def _job_names(jobs: DataFrame) -> DataFrame:
    return jobs.dropDuplicates(JOB).select(*JOB, F.col("name").alias("_name"))


def recent_job_failures(
    job_history: DataFrame, jobs: DataFrame, pattern: str, as_of: str, days: int = 2
) -> DataFrame:
    """Jobs whose name contains ``pattern`` (case-insensitive) that failed
    after ``as_of - days`` and up to ``as_of``: count and latest failure."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(days))
    fails = (
        _outcomes(job_history)
        .filter(F.col("run_status") == FAILED)
        .withColumn("_at", packed_timestamp(F.col("run_date"), F.col("run_time")))
        .filter((F.col("_at") > start) & (F.col("_at") <= end))
    )
    names = _job_names(jobs).filter(F.lower(rtrim_blanks(F.col("_name"))).contains(pattern.lower()))
    return (
        fails.join(names, JOB)
        .groupBy(*JOB)
        .agg(
            F.first(F.trim(F.col("_name"))).alias("job_name"),
            F.count(F.lit(1)).alias("failures"),
            F.max("_at").alias("last_failure"),
        )
        .select(*JOB, "job_name", "failures", "last_failure")
    )


def fleet_scope(jobs: DataFrame, job_like: str, exclude_like: str | None) -> DataFrame:
    """Servers that run a job whose name contains ``job_like`` and whose own
    name does not contain ``exclude_like`` (both case-insensitive)."""
    s = jobs.filter(F.lower(F.col("name")).contains(job_like.lower()))
    if exclude_like:
        s = s.filter(~F.lower(F.col("server")).contains(exclude_like.lower()))
    return s.select("server").distinct()


def fleet_job_status_check(
    job_history: DataFrame,
    jobs: DataFrame,
    job_like: str = "sync",
    exclude_like: str | None = "west",
    as_of: str = "2026-03-09 00:00:00",
    days: int = 2,
) -> DataFrame:
    """Recent failures of the matching jobs on the servers in scope, read
    from one scan of the fleet's job history."""
    scope = fleet_scope(jobs, job_like, exclude_like)
    return recent_job_failures(job_history, jobs, job_like, as_of, days).join(scope, "server", "left_semi")


def job_failure_rates(job_history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Daily runs, failures, retries, cancellations and failed steps per job."""
    hist = job_history.dropDuplicates(["server", "instance_id"]).withColumn("day", packed_date(F.col("run_date")))
    status = F.col("run_status")
    outcomes = hist.filter(F.col("step_id") == 0).groupBy(*JOB, "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(status == FAILED, 1)).alias("failed"),
        F.count(F.when(status == RETRY, 1)).alias("retried"),
        F.count(F.when(status == CANCELLED, 1)).alias("cancelled"),
    )
    steps = hist.filter((F.col("step_id") > 0) & (status == FAILED)).groupBy(*JOB, "day").agg(
        F.count(F.lit(1)).alias("failed_steps")
    )
    out = outcomes.join(steps, [*JOB, "day"], "left").join(_job_names(jobs), JOB, "left")
    return out.select(
        *JOB,
        "day",
        rtrim_blanks(F.col("_name")).alias("job_name"),
        "runs",
        "failed",
        "retried",
        "cancelled",
        F.coalesce("failed_steps", F.lit(0)).cast("bigint").alias("failed_steps"),
    )
