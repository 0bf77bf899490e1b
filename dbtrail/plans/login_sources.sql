-- Where and with what each login connects.
SELECT server, login_name, count(DISTINCT host_name) AS hosts, count(DISTINCT program_name) AS programs,
       count(DISTINCT lower(database_name)) AS databases, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(DISTINCT (snapshot_ts, session_id, request_id, ecid)) AS samples
FROM connection_history GROUP BY ALL
