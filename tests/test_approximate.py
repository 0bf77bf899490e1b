"""Approximate aggregates stay inside their stated error bounds."""

import math

import duckdb

from conftest import data_dir
from dbtrail.plans import activity


def test_lock_wait_quantiles_within_one_percent_of_rank(spark):
    root = data_dir("sf0.01")
    got = {r.server: r for r in activity.lock_wait_quantiles(spark, root).collect()}
    values = duckdb.sql(
        f"SELECT server, list(wait_time ORDER BY wait_time) FROM (SELECT DISTINCT * FROM read_parquet('{root}/processes.parquet')) "
        f"WHERE starts_with(wait_type, 'LCK_M_') AND wait_time IS NOT NULL GROUP BY server"
    ).fetchall()
    assert set(got) == {s for s, _ in values}
    for server, vals in values:
        n = len(vals)
        assert got[server].waits == n
        for q, v in ((0.5, got[server].p50), (0.95, got[server].p95), (0.99, got[server].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
