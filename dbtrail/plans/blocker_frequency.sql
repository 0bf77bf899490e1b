-- Rows involved in blocking per command, as recorded.
WITH m AS (SELECT DISTINCT * FROM processes WHERE ecid = 0),
involved AS (
  SELECT * FROM m WHERE blocked > 0 AND blocked <> session_id
  UNION
  SELECT * FROM m WHERE EXISTS (
    SELECT 1 FROM m AS o WHERE o.server = m.server AND o.snapshot_ts = m.snapshot_ts
      AND o.blocked = m.session_id AND o.session_id <> m.session_id)
)
SELECT cmd, count(cmd) AS recorded FROM involved GROUP BY cmd
