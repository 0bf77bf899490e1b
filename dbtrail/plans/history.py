"""History-table jobs: idempotent append of recorded blocking rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbtrail.sources.day_table import DayTable
from dbtrail.sources.sinks import DATE_COL, append_history, scratch_dir
from dbtrail.sources.telemetry import read_table

# Key of a blocking-history row: one row per session, request, transaction
# and database in each sample.
BLOCKING_HISTORY_KEY = [
    "server",
    "snapshot_ts",
    "session_id",
    "request_id",
    "transaction_id",
    "database_name",
]


def blocking_history_append(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the collector's blocking rows (replays included) to a history
    table partitioned by snapshot date and return what the table holds."""
    rows = read_table(spark, root, "blocking_history")
    target = target or scratch_dir(spark, "blocking-history")
    append_history(spark, rows, target, BLOCKING_HISTORY_KEY)
    return DayTable(spark, target).read().select(*rows.columns)


__all__ = ["blocking_history_append", "BLOCKING_HISTORY_KEY", "DATE_COL"]
