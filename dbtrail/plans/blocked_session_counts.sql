-- Distinct sessions each session blocks directly or transitively, per snapshot.
WITH RECURSIVE m AS (SELECT DISTINCT * FROM processes WHERE ecid = 0),
e AS (SELECT server, snapshot_ts, session_id AS v, blocked AS b FROM m
      WHERE blocked > 0 AND blocked <> session_id),
r(server, snapshot_ts, v, a) AS (
  SELECT server, snapshot_ts, v, b FROM e
  UNION
  SELECT r.server, r.snapshot_ts, r.v, e.b FROM r JOIN e
    ON r.server = e.server AND r.snapshot_ts = e.snapshot_ts AND r.a = e.v
)
SELECT m.server, m.snapshot_ts, m.session_id,
       CAST(count(DISTINCT CASE WHEN r.v <> r.a THEN r.v END) AS INTEGER) AS blocked_session_count
FROM m LEFT JOIN r ON m.server = r.server AND m.snapshot_ts = r.snapshot_ts AND m.session_id = r.a
GROUP BY ALL
