-- Runs of recorded minutes in which a session was blocked.
WITH h AS (SELECT * FROM blocking_history WHERE blocker_session_id > 0 AND blocker_session_id <> session_id),
t AS (SELECT DISTINCT server, session_id, host_name, program_name, snapshot_ts FROM h),
g AS (SELECT *, CASE WHEN epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER w) <= 150000000 THEN 0 ELSE 1 END AS opens
      FROM t WINDOW w AS (PARTITION BY server, session_id, host_name, program_name ORDER BY snapshot_ts)),
e AS (SELECT *, sum(opens) OVER (PARTITION BY server, session_id, host_name, program_name ORDER BY snapshot_ts) AS episode FROM g)
SELECT e.server, e.session_id, e.host_name, e.program_name, min(e.snapshot_ts) AS block_start_time, max(e.snapshot_ts) AS last_updated,
       CAST((epoch_us(max(e.snapshot_ts)) - epoch_us(min(e.snapshot_ts))) // 1000000 AS BIGINT) AS time_blocked_secs,
       count(DISTINCT e.snapshot_ts) AS samples, count(DISTINCT h.blocker_session_id) AS blockers
FROM e JOIN h ON e.server = h.server AND e.session_id = h.session_id AND e.snapshot_ts = h.snapshot_ts
  AND e.host_name IS NOT DISTINCT FROM h.host_name AND e.program_name IS NOT DISTINCT FROM h.program_name
GROUP BY e.server, e.session_id, e.host_name, e.program_name, e.episode
