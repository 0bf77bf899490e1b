-- Work per cached statement between consecutive snapshots of its server.
WITH s AS (SELECT server, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY server ORDER BY snapshot_ts) AS prev_ts
           FROM (SELECT DISTINCT server, snapshot_ts FROM query_stats)),
d AS (
  SELECT c.server, c.snapshot_ts, c.sql_handle, c.plan_handle, c.start_offset, c.end_offset,
         CASE WHEN p.creation_time = c.creation_time THEN c.execution_count - p.execution_count ELSE c.execution_count END AS executions,
         CASE WHEN p.creation_time = c.creation_time THEN c.total_worker_time - p.total_worker_time ELSE c.total_worker_time END AS worker_us,
         CASE WHEN p.creation_time = c.creation_time THEN c.total_elapsed_time - p.total_elapsed_time ELSE c.total_elapsed_time END AS elapsed_us,
         CASE WHEN p.creation_time = c.creation_time THEN c.total_logical_reads - p.total_logical_reads ELSE c.total_logical_reads END AS logical_reads
  FROM query_stats c JOIN s USING (server, snapshot_ts)
  LEFT JOIN query_stats p ON p.server = c.server AND p.snapshot_ts = s.prev_ts AND p.sql_handle = c.sql_handle
       AND p.plan_handle = c.plan_handle AND p.start_offset = c.start_offset AND p.end_offset = c.end_offset
  WHERE s.prev_ts IS NOT NULL
)
SELECT * FROM d WHERE executions >= 0 AND worker_us >= 0 AND elapsed_us >= 0 AND logical_reads >= 0
