-- Every blocked session paired with the root at the top of its chain.
WITH RECURSIVE h AS (SELECT DISTINCT * FROM blocking_history),
c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY server, snapshot_ts, session_id ORDER BY
      database_name NULLS LAST, blocker_session_id NULLS LAST, request_id NULLS LAST,
      transaction_id NULLS LAST, sql_statement NULLS LAST, wait_resources NULLS LAST,
      wait_time NULLS LAST, login_name NULLS LAST) AS rn
    FROM h) WHERE rn = 1
),
roots AS (SELECT DISTINCT server, snapshot_ts, session_id FROM h WHERE blocker_session_id IS NULL OR blocker_session_id = 0),
e AS (SELECT DISTINCT server, snapshot_ts, blocker_session_id AS p, session_id AS ch FROM h
      WHERE blocker_session_id > 0 AND blocker_session_id <> session_id),
w(server, snapshot_ts, root, node, depth, path) AS (
  SELECT r.server, r.snapshot_ts, r.session_id, e.ch, 1, [r.session_id, e.ch] FROM roots r JOIN e
    ON e.server = r.server AND e.snapshot_ts = r.snapshot_ts AND e.p = r.session_id
  UNION ALL
  SELECT w.server, w.snapshot_ts, w.root, e.ch, w.depth + 1, list_append(w.path, e.ch) FROM w JOIN e
    ON e.server = w.server AND e.snapshot_ts = w.snapshot_ts AND e.p = w.node AND NOT list_contains(w.path, e.ch)
),
d AS (SELECT server, snapshot_ts, root, node, CAST(min(depth) AS INTEGER) AS depth FROM w GROUP BY ALL)
SELECT d.server, d.snapshot_ts, d.root AS root_session_id, d.node AS session_id, d.depth,
       r.database_name AS root_database_name, r.sql_statement AS root_statement,
       n.database_name, n.sql_statement, n.wait_time, n.wait_resources
FROM d
JOIN c AS r ON r.server = d.server AND r.snapshot_ts = d.snapshot_ts AND r.session_id = d.root
JOIN c AS n ON n.server = d.server AND n.snapshot_ts = d.snapshot_ts AND n.session_id = d.node
