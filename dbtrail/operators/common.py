"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

S = ["server", "snapshot_ts"]


def distinct_by_snapshot(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows, partitioning by the snapshot key.

    Hash-partitioning on (server, snapshot_ts) first lets the de-duplication
    and every later per-snapshot group and window reuse one shuffle.  A key
    group is one server at one instant, so no single group grows with the
    fleet or its history: a server holding a third of all rows still spreads
    over all of its snapshots.
    """
    return df.repartition(*S).distinct()


def main_rows(processes: DataFrame) -> DataFrame:
    """De-duplicated main-thread rows (ecid 0), normally one per session and
    snapshot."""
    return distinct_by_snapshot(processes.filter(F.col("ecid") == 0))


def blocker_of(session: Column, blocked: Column) -> Column:
    """Blocking session id, with self-blocking (parallel threads) read as 0."""
    return F.when(blocked == session, F.lit(0)).otherwise(blocked)


def is_blocked(session: Column, blocked: Column) -> Column:
    return (blocked > 0) & (blocked != session)


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds between two timestamps (truncated toward zero)."""
    return F.timestamp_diff("SECOND", start, end)


def dense_rank_global(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """``1 + rows with a strictly larger value`` over the whole frame.

    Computed from the histogram of values instead of one global window: the
    histogram has one row per distinct value (bounded by the value range),
    and is joined back on the value, so no task ever sees all rows.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(out))
    return df.join(ranks, value, "left")


def number_in_steps(df: DataFrame, group: list[str], steps: list[Column], order: list[Column], out: str = "rank") -> DataFrame:
    """``row_number`` of each group's rows by ``order``, without a task that sees a whole group.

    ``steps`` are ascending, never NULL, and follow from ``order``: rows of a
    lower step come first.  Rows are numbered within their step, and the
    number of rows in all lower steps is added.
    """
    names = [f"_step{i}" for i in range(len(steps))]
    df = df.select("*", *[c.alias(n) for c, n in zip(steps, names, strict=True)])
    lower = Window.partitionBy(*group).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(*group, *names).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(*group, *names, F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_lower"))
    own = F.row_number().over(Window.partitionBy(*group, *names).orderBy(*order))
    return df.withColumn("_own", own).join(sizes, [*group, *names]).withColumn(out, (F.col("_own") + F.col("_lower")).cast("int")).drop(*names, "_own", "_lower")
