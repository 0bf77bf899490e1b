"""Wait and query-statistics jobs over a telemetry folder: (spark, root) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbtrail.operators import query_stats as qs
from dbtrail.operators import waits
from dbtrail.sources.telemetry import read_table


def wait_stats_delta(spark: SparkSession, root: str) -> DataFrame:
    """Per server, wait type and consecutive snapshot pair: the change in wait time,
    signal time and task count."""
    return waits.wait_stats_delta(read_table(spark, root, "wait_stats"))


def cpu_pressure_waits(spark: SparkSession, root: str) -> DataFrame:
    """Pareto of cumulative waits at each server's latest snapshot."""
    return waits.cpu_pressure_waits(read_table(spark, root, "wait_stats"))


def wait_stats_report(spark: SparkSession, root: str) -> DataFrame:
    """Interval wait report: for every pair of consecutive snapshots of a server, the
    waits that make up the first ``threshold`` percent of the interval's non-benign
    wait time, with shares and per-wait means."""
    return waits.wait_stats_report(read_table(spark, root, "wait_stats"))


def wait_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All counters of every snapshot ranked by total wait time."""
    return waits.wait_ranking(read_table(spark, root, "wait_stats"))


def wait_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily wait time per server and wait type, summed from interval deltas so restarts
    do not distort totals, with each type's share of the day."""
    return waits.wait_trend_daily(read_table(spark, root, "wait_stats"))


def cached_query_stats(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Per cached unencrypted statement at each server's latest snapshot: recompiles,
    wait, CPU, I/O and duration figures."""
    return qs.cached_query_stats(read_table(spark, root, "query_stats"), read_table(spark, root, "sql_text"), pattern)


def top_queries(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Union of the top ``n`` statements by CPU and by logical reads per server at its
    latest snapshot, with both ranks (NULL beyond ``n``)."""
    return qs.top_queries(
        read_table(spark, root, "query_stats"),
        read_table(spark, root, "sql_text"),
        read_table(spark, root, "database_catalog"),
        n,
    )


def query_stats_delta(spark: SparkSession, root: str) -> DataFrame:
    """Work done by each cached statement between consecutive snapshots of its server."""
    return qs.query_stats_delta(read_table(spark, root, "query_stats"))
