-- Sessions blocking at least one other, ranked fleet-wide (ties share a rank).
WITH RECURSIVE m AS (SELECT DISTINCT * FROM processes WHERE ecid = 0),
e AS (SELECT server, snapshot_ts, session_id AS v, blocked AS b FROM m
      WHERE blocked > 0 AND blocked <> session_id),
r(server, snapshot_ts, v, a) AS (
  SELECT server, snapshot_ts, v, b FROM e
  UNION
  SELECT r.server, r.snapshot_ts, r.v, e.b FROM r JOIN e
    ON r.server = e.server AND r.snapshot_ts = e.snapshot_ts AND r.a = e.v
),
c AS (
  SELECT server, snapshot_ts, a AS session_id, CAST(count(DISTINCT v) AS INTEGER) AS blocked_session_count
  FROM r WHERE v <> a GROUP BY ALL
)
SELECT c.server, c.snapshot_ts, c.session_id, c.blocked_session_count, m.login_name,
       rtrim(m.program_name, ' ') AS program_name,
       CAST(rank() OVER (ORDER BY c.blocked_session_count DESC) AS INTEGER) AS rank
FROM c JOIN m USING (server, snapshot_ts, session_id)
