-- Begun transactions with their log, held locks and blocked sessions.
WITH RECURSIVE m AS (SELECT DISTINCT * FROM processes WHERE ecid = 0),
e AS (SELECT server, snapshot_ts, session_id AS v, blocked AS b FROM m
      WHERE blocked > 0 AND blocked <> session_id),
r(server, snapshot_ts, v, a) AS (
  SELECT server, snapshot_ts, v, b FROM e
  UNION
  SELECT r.server, r.snapshot_ts, r.v, e.b FROM r JOIN e
    ON r.server = e.server AND r.snapshot_ts = e.snapshot_ts AND r.a = e.v
),
c AS (SELECT m.server, m.snapshot_ts, m.session_id,
       CAST(count(DISTINCT CASE WHEN r.v <> r.a THEN r.v END) AS INTEGER) AS blocked_session_count
FROM m LEFT JOIN r ON m.server = r.server AND m.snapshot_ts = r.snapshot_ts AND m.session_id = r.a
GROUP BY ALL),
l AS (SELECT DISTINCT * FROM locks),
t AS (SELECT server, snapshot_ts, session_id, transaction_id, min(begin_time) AS begin_time,
             count(DISTINCT database_id) FILTER (database_id <> 32767) AS databases,
             sum(coalesce(log_records, 0)) AS log_records, sum(coalesce(log_bytes, 0)) AS log_bytes
      FROM l WHERE resource_type = 'DATABASE' AND transaction_id IS NOT NULL AND begin_time IS NOT NULL GROUP BY ALL),
k AS (SELECT server, snapshot_ts, session_id, count(*) AS n FROM l WHERE request_status = 'GRANT' AND resource_type <> 'DATABASE' GROUP BY ALL),
i AS (SELECT server, snapshot_ts, session_id, bool_or(lower(trim(status)) = 'sleeping') AS idle FROM processes WHERE ecid = 0 GROUP BY ALL)
SELECT server, snapshot_ts, session_id, transaction_id, begin_time,
       CAST((epoch_us(snapshot_ts) - epoch_us(begin_time)) // 1000000 AS BIGINT) AS age_seconds, databases,
       CAST(log_records AS BIGINT) AS log_records, CAST(log_bytes AS BIGINT) AS log_bytes, coalesce(k.n, 0) AS held_locks,
       CAST(coalesce(c.blocked_session_count, 0) AS BIGINT) AS blocked_sessions, coalesce(i.idle, false) AS is_idle
FROM t LEFT JOIN k USING (server, snapshot_ts, session_id) LEFT JOIN c USING (server, snapshot_ts, session_id)
  LEFT JOIN i USING (server, snapshot_ts, session_id)
