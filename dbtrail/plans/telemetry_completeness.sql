WITH snapshots AS (
    SELECT server, 'processes' AS source, snapshot_ts, count(*) AS n, count(DISTINCT t) AS different
    FROM processes t GROUP BY server, snapshot_ts
    UNION ALL
    SELECT server, 'connection_history', snapshot_ts, count(*), count(DISTINCT t)
    FROM connection_history t GROUP BY server, snapshot_ts
    UNION ALL
    SELECT server, 'wait_stats', snapshot_ts, count(*), count(DISTINCT t)
    FROM wait_stats t GROUP BY server, snapshot_ts
    UNION ALL
    SELECT server, 'query_stats', snapshot_ts, count(*), count(DISTINCT t)
    FROM query_stats t GROUP BY server, snapshot_ts
), gaps AS (
    SELECT *, epoch(snapshot_ts - lag(snapshot_ts) OVER (PARTITION BY server, source ORDER BY snapshot_ts)) AS gap
    FROM snapshots
)
SELECT
    server,
    source,
    CAST(sum(n) AS BIGINT) AS row_count,
    CAST(sum(n - different) AS BIGINT) AS repeated_rows,
    count(*) AS snapshots,
    min(snapshot_ts) AS first_snapshot,
    max(snapshot_ts) AS last_snapshot,
    CAST(floor(max(gap)) AS BIGINT) AS longest_gap_secs
FROM gaps
GROUP BY server, source
