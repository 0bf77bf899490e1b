-- Point and sustained blocking alerts per recorded sample.
WITH h AS (SELECT DISTINCT * FROM blocking_history),
s AS (SELECT server, snapshot_ts, CAST(count(DISTINCT session_id) AS INTEGER) AS c FROM h
      WHERE blocker_session_id > 0 AND blocker_session_id <> session_id GROUP BY ALL),
hi AS (SELECT *, CASE WHEN lag(snapshot_ts) OVER w IS NULL
                        OR epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER w) > 150000000
                      THEN 1 ELSE 0 END AS st
       FROM s WHERE c >= 10 WINDOW w AS (PARTITION BY server ORDER BY snapshot_ts)),
runs AS (SELECT *, sum(st) OVER (PARTITION BY server ORDER BY snapshot_ts ROWS UNBOUNDED PRECEDING) AS run FROM hi),
flag AS (SELECT server, snapshot_ts,
                snapshot_ts >= min(snapshot_ts) OVER (PARTITION BY server, run) + INTERVAL 5 MINUTE AS ca
         FROM runs)
SELECT s.server, s.snapshot_ts, s.c AS blocked_sessions, s.c >= 20 AS point_alert,
       coalesce(flag.ca, false) AS continuous_alert
FROM s LEFT JOIN flag USING (server, snapshot_ts)
