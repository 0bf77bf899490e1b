-- Selected sessions plus all their direct and transitive blockers.
WITH RECURSIVE m AS (SELECT DISTINCT * FROM processes WHERE ecid = 0),
sel AS (
  SELECT server, snapshot_ts, session_id FROM m
  WHERE host_process IS NOT NULL
    AND (lower(trim(status)) <> 'sleeping' OR open_tran > 0)
    AND (program_name IS NULL OR NOT starts_with(lower(program_name), 'sqlagent - '))
),
e AS (SELECT server, snapshot_ts, session_id AS v, blocked AS b FROM m WHERE blocked > 0 AND blocked <> session_id),
r(server, snapshot_ts, node) AS (
  SELECT server, snapshot_ts, session_id FROM sel
  UNION
  SELECT r.server, r.snapshot_ts, e.b FROM r JOIN e ON e.server = r.server AND e.snapshot_ts = r.snapshot_ts AND e.v = r.node
)
SELECT DISTINCT r.server, r.snapshot_ts, r.node AS session_id,
       EXISTS (SELECT 1 FROM sel WHERE sel.server = r.server AND sel.snapshot_ts = r.snapshot_ts AND sel.session_id = r.node) AS is_selected
FROM r JOIN m ON m.server = r.server AND m.snapshot_ts = r.snapshot_ts AND m.session_id = r.node
