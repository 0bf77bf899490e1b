-- Pareto of cumulative waits at each server's latest snapshot, by a triangular self-join.
WITH w AS (SELECT DISTINCT * FROM wait_stats),
l AS (SELECT * FROM w WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM w AS x WHERE x.server = w.server)
        AND wait_type NOT IN ('CLR_SEMAPHORE', 'CLR_AUTO_EVENT', 'CLR_MANUAL_EVENT', 'LAZYWRITER_SLEEP',
                              'RESOURCE_QUEUE', 'SLEEP_TASK', 'SLEEP_SYSTEMTASK', 'SQLTRACE_BUFFER_FLUSH', 'WAITFOR')),
r AS (SELECT *, row_number() OVER (PARTITION BY server ORDER BY wait_time_ms DESC, wait_type) AS rk,
             sum(wait_time_ms) OVER (PARTITION BY server) AS total FROM l),
t AS (SELECT a.server, a.wait_type, a.rk, a.wait_time_ms, a.signal_wait_time_ms, a.waiting_tasks_count, a.total,
             coalesce(sum(b.wait_time_ms) FILTER (WHERE b.rk < a.rk), 0) AS before
      FROM r a JOIN r b ON a.server = b.server GROUP BY ALL)
SELECT server, wait_type, CAST(rk AS INTEGER) AS rank,
       CAST((wait_time_ms * 200 + 1000) // 2000 AS DECIMAL(38, 0)) * 0.01::DECIMAL(3, 2) AS wait_s,
       CAST(((wait_time_ms - signal_wait_time_ms) * 200 + 1000) // 2000 AS DECIMAL(38, 0)) * 0.01::DECIMAL(3, 2) AS resource_s,
       CAST((signal_wait_time_ms * 200 + 1000) // 2000 AS DECIMAL(38, 0)) * 0.01::DECIMAL(3, 2) AS signal_s,
       waiting_tasks_count AS waiting_tasks,
       CAST((wait_time_ms * 20000 + total) // (2 * total) AS DECIMAL(38, 0)) * 0.01::DECIMAL(3, 2) AS pct,
       CAST(((before + wait_time_ms) * 20000 + total) // (2 * total) AS DECIMAL(38, 0)) * 0.01::DECIMAL(3, 2) AS running_pct,
       CASE WHEN waiting_tasks_count = 0 THEN 0 ELSE CAST((wait_time_ms * 20000 + waiting_tasks_count * 1000) // (waiting_tasks_count * 2000) AS DECIMAL(38, 0)) * 0.0001::DECIMAL(5, 4) END AS avg_wait_s,
       CASE WHEN waiting_tasks_count = 0 THEN 0 ELSE CAST(((wait_time_ms - signal_wait_time_ms) * 20000 + waiting_tasks_count * 1000) // (waiting_tasks_count * 2000) AS DECIMAL(38, 0)) * 0.0001::DECIMAL(5, 4) END AS avg_res_s,
       CASE WHEN waiting_tasks_count = 0 THEN 0 ELSE CAST((signal_wait_time_ms * 20000 + waiting_tasks_count * 1000) // (waiting_tasks_count * 2000) AS DECIMAL(38, 0)) * 0.0001::DECIMAL(5, 4) END AS avg_sig_s
FROM t WHERE 100 * before < 95 * total
