-- Daily wait totals per server and wait type from interval deltas.
WITH w AS (SELECT DISTINCT * FROM wait_stats),
s AS (SELECT server, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY server ORDER BY snapshot_ts) AS prev_ts
      FROM (SELECT DISTINCT server, snapshot_ts FROM w)),
d AS (
  SELECT c.server, CAST(c.snapshot_ts AS DATE) AS day, c.wait_type,
         CASE WHEN p.wait_type IS NULL THEN c.wait_time_ms ELSE c.wait_time_ms - p.wait_time_ms END AS wait_ms,
         CASE WHEN p.wait_type IS NULL THEN c.signal_wait_time_ms ELSE c.signal_wait_time_ms - p.signal_wait_time_ms END AS signal_ms,
         CASE WHEN p.wait_type IS NULL THEN c.waiting_tasks_count ELSE c.waiting_tasks_count - p.waiting_tasks_count END AS tasks
  FROM w c JOIN s USING (server, snapshot_ts)
  LEFT JOIN w p ON p.server = c.server AND p.snapshot_ts = s.prev_ts AND p.wait_type = c.wait_type
  WHERE s.prev_ts IS NOT NULL
    AND ((p.wait_type IS NULL AND c.wait_time_ms > 0)
      OR (p.wait_type IS NOT NULL AND c.waiting_tasks_count > p.waiting_tasks_count AND c.wait_time_ms > p.wait_time_ms))
),
g AS (SELECT server, day, wait_type, CAST(sum(wait_ms) AS BIGINT) AS wait_ms, CAST(sum(signal_ms) AS BIGINT) AS signal_ms,
             CAST(sum(tasks) AS BIGINT) AS tasks, count(*) AS intervals FROM d GROUP BY ALL)
SELECT *, CAST(wait_ms AS DOUBLE) / sum(wait_ms) OVER (PARTITION BY server, day) AS share FROM g
