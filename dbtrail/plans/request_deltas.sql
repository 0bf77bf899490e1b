-- Per-session change since the server's previous snapshot.
WITH m AS (SELECT DISTINCT * FROM processes WHERE ecid = 0),
s AS (SELECT server, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY server ORDER BY snapshot_ts) AS prev_ts
      FROM (SELECT DISTINCT server, snapshot_ts FROM processes)),
b AS (SELECT server, snapshot_ts, session_id, login_time,
             min({'cpu': cpu, 'physical_io': physical_io, 'memory_usage': memory_usage}) AS p
      FROM m GROUP BY ALL)
SELECT m.server, m.snapshot_ts, m.session_id,
       CASE WHEN m.cpu - b.p.cpu >= 0 THEN m.cpu - b.p.cpu END AS cpu_delta,
       CASE WHEN m.physical_io - b.p.physical_io >= 0 THEN m.physical_io - b.p.physical_io END AS io_delta,
       CASE WHEN m.memory_usage - b.p.memory_usage >= 0 THEN m.memory_usage - b.p.memory_usage END AS memory_delta,
       CAST((epoch_us(m.snapshot_ts) - epoch_us(s.prev_ts)) // 1000 AS BIGINT) AS interval_ms
FROM m JOIN s USING (server, snapshot_ts)
LEFT JOIN b ON b.server = m.server AND b.snapshot_ts = s.prev_ts AND b.session_id = m.session_id
           AND b.login_time = m.login_time
