-- Sessions that block others and are not blocked themselves, with a diagnosis.
WITH m AS (SELECT DISTINCT * FROM processes WHERE ecid = 0),
named AS (
  SELECT server, snapshot_ts, blocked AS session_id, count(DISTINCT session_id) AS n
  FROM m WHERE blocked > 0 AND blocked <> session_id GROUP BY ALL
)
SELECT m.server, m.snapshot_ts, m.session_id, lower(trim(m.status)) AS status, m.login_name,
       m.host_name, m.login_time, CAST(named.n AS INTEGER) AS blocked_direct,
       CASE WHEN lower(trim(m.status)) = 'sleeping' THEN 'no request'
            WHEN m.wait_type IS NOT NULL THEN 'waiting'
            WHEN lower(trim(m.status)) = 'runnable' THEN 'runnable'
            WHEN lower(trim(m.status)) = 'suspended' THEN 'suspended'
            ELSE 'other' END AS diagnosis
FROM m JOIN named USING (server, snapshot_ts, session_id)
WHERE NOT (m.blocked > 0 AND m.blocked <> m.session_id)
