-- Thread rows collapsed per request and distinct wait.
WITH t AS (SELECT DISTINCT *, CASE WHEN blocked = session_id THEN 0 ELSE blocked END AS blocker FROM processes),
g AS (SELECT server, snapshot_ts, session_id, request_id, wait_type, wait_resource, blocker,
             max(wait_time) AS wait_time, max(cpu) AS cpu, max(physical_io) AS physical_io, count(*) AS threads
      FROM t GROUP BY ALL),
r AS (SELECT server, snapshot_ts, session_id, request_id, max(sql_handle) AS sql_handle,
             max(login_name) AS login_name, max(memory_usage) AS memory_usage, max(open_tran) AS open_tran
      FROM t GROUP BY ALL)
SELECT g.*, r.sql_handle, r.login_name, r.memory_usage, r.open_tran
FROM g JOIN r USING (server, snapshot_ts, session_id, request_id)
