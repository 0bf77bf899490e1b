-- Change of each request's task figures since the server's previous snapshot.
WITH w AS (SELECT server, snapshot_ts, session_id, request_id, sum(reads) AS reads, sum(writes) AS writes,
                  sum(context_switches) AS switches, sum(cpu_ms) AS cpu, sum(tempdb_pages) AS pages FROM tasks GROUP BY ALL),
p AS (SELECT server, snapshot_ts, session_id, request_id, max(last_batch) AS start FROM processes WHERE ecid = 0 GROUP BY ALL),
s AS (SELECT server, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY server ORDER BY snapshot_ts) AS previous
      FROM (SELECT DISTINCT server, snapshot_ts FROM tasks)),
r AS (SELECT w.*, p.start, s.previous FROM w LEFT JOIN p USING (server, snapshot_ts, session_id, request_id) JOIN s USING (server, snapshot_ts))
SELECT n.server, n.snapshot_ts, n.session_id, n.request_id,
       CAST(CASE WHEN n.reads >= b.reads THEN n.reads - b.reads END AS BIGINT) AS reads_delta,
       CAST(CASE WHEN n.writes >= b.writes THEN n.writes - b.writes END AS BIGINT) AS writes_delta,
       CAST(CASE WHEN n.switches >= b.switches THEN n.switches - b.switches END AS BIGINT) AS context_switches_delta,
       CAST(CASE WHEN n.cpu >= b.cpu THEN n.cpu - b.cpu END AS BIGINT) AS cpu_delta,
       CAST(CASE WHEN n.pages >= b.pages THEN n.pages - b.pages END AS BIGINT) AS tempdb_pages_delta,
       CAST((epoch_us(n.snapshot_ts) - epoch_us(n.previous)) // 1000 AS BIGINT) AS interval_ms
FROM r n LEFT JOIN r b ON b.server = n.server AND b.snapshot_ts = n.previous AND b.session_id = n.session_id
  AND b.request_id = n.request_id AND b.start = n.start
