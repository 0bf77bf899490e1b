"""Properties that hold for any input: layout independence and delta sums."""

import datetime as dt
import random

from conftest import data_dir
from dbtrail.operators.blocking import blocked_session_counts, blocking_episodes
from dbtrail.operators.waits import wait_stats_delta
from dbtrail.sources.schemas import SCHEMAS
from dbtrail.sources.telemetry import read_table


def test_partition_count_and_order_do_not_matter(spark):
    root = data_dir("sf0.001")
    p = read_table(spark, root, "processes")
    h = read_table(spark, root, "blocking_history")
    base = sorted(tuple(r) for r in blocked_session_counts(p).collect())
    shuffled = p.repartition(7).sortWithinPartitions("session_id", ascending=False)
    assert sorted(tuple(r) for r in blocked_session_counts(shuffled).collect()) == base
    assert sorted(tuple(r) for r in blocked_session_counts(p.coalesce(1)).collect()) == base
    eps = sorted(tuple(r) for r in blocking_episodes(h).collect())
    assert sorted(tuple(r) for r in blocking_episodes(h.repartition(5)).collect()) == eps


def test_rising_counters_sum_to_last_minus_first(spark):
    rnd = random.Random(11)
    rows, first, last = [], {}, {}
    t0 = dt.datetime(2026, 3, 2)
    for k in range(15):
        ts = t0 + dt.timedelta(minutes=k)
        for w in ("A", "B"):
            prev = last.get(w, (0, 0, 0))
            cur = (prev[0] + rnd.randint(1, 5), prev[1] + rnd.randint(1, 90), prev[2] + rnd.randint(0, 3))
            rows.append(("s", ts, w, cur[0], cur[1], 0, cur[2]))
            first.setdefault(w, cur)
            last[w] = cur
    deltas = wait_stats_delta(spark.createDataFrame(rows, SCHEMAS["wait_stats"]))
    sums = {r.wait_type: (r["sum(tasks)"], r["sum(wait_ms)"], r["sum(signal_ms)"])
            for r in deltas.groupBy("wait_type").sum("tasks", "wait_ms", "signal_ms").collect()}
    for w in ("A", "B"):
        assert sums[w] == tuple(last[w][i] - first[w][i] for i in range(3))
