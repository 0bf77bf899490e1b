"""Work of requests, summed over the tasks (threads) that do it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbtrail.operators.activity import snapshot_sequence
from dbtrail.operators.common import S

REQUEST = [*S, "session_id", "request_id"]
COUNTERS = {"reads": "reads", "writes": "writes", "context_switches": "context_switches", "cpu_ms": "cpu", "tempdb_pages": "tempdb_pages"}


def request_task_deltas(tasks: DataFrame, processes: DataFrame) -> DataFrame:
    """Change in each request's reads, writes, context switches, CPU and tempdb
    pages since its server's previous snapshot.

    Deltas are NULL unless the previous snapshot holds the same request with
    the same start (its last batch), and where a counter went down.
    """
    start = processes.filter("ecid = 0").groupBy(*REQUEST).agg(F.max("last_batch").alias("start"))
    work = tasks.groupBy(*REQUEST).agg(*[F.sum(c).alias(c) for c in COUNTERS]).join(start, REQUEST, "left")
    before = work.filter("start IS NOT NULL").select(
        "server", F.col("snapshot_ts").alias("prev_snapshot_ts"), "session_id", "request_id", "start", F.struct(*COUNTERS).alias("before")
    )
    now = work.join(snapshot_sequence(tasks), S)
    found = now.join(before, ["server", "prev_snapshot_ts", "session_id", "request_id", "start"], "left")
    deltas = [F.when(F.col(c) >= F.col(f"before.{c}"), F.col(c) - F.col(f"before.{c}")).alias(f"{name}_delta") for c, name in COUNTERS.items()]
    return found.select(
        *REQUEST, *deltas, F.timestamp_diff("MILLISECOND", F.col("prev_snapshot_ts"), F.col("snapshot_ts")).alias("interval_ms")
    )
