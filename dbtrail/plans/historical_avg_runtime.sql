-- Mean past runtime of the statement each session is running.
WITH m AS (SELECT DISTINCT * FROM processes WHERE ecid = 0 AND NOT regexp_full_match(sql_handle, '0x0+')),
qs_snaps AS (SELECT DISTINCT server, snapshot_ts FROM query_stats),
as_of_snap AS (SELECT ps.server, ps.snapshot_ts, max(q.snapshot_ts) AS qs_ts
         FROM (SELECT DISTINCT server, snapshot_ts FROM m) ps
         LEFT JOIN qs_snaps q ON q.server = ps.server AND q.snapshot_ts <= ps.snapshot_ts GROUP BY ALL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server, snapshot_ts, sql_handle, start_offset, end_offset
                                                     ORDER BY execution_count DESC, plan_handle) AS rn FROM query_stats) WHERE rn = 1)
SELECT m.server, m.snapshot_ts, m.session_id,
       CASE WHEN b.execution_count > 0 THEN (b.total_elapsed_time // b.execution_count) // 1000 END AS avg_elapsed_ms
FROM m JOIN as_of_snap USING (server, snapshot_ts)
LEFT JOIN best b ON b.server = m.server AND b.snapshot_ts = as_of_snap.qs_ts AND b.sql_handle = m.sql_handle
                AND b.start_offset = m.stmt_start AND b.end_offset = m.stmt_end
