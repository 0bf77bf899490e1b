-- Latest backups of every database and hours since the last full.
WITH b AS (SELECT * FROM backups WHERE start_time <= TIMESTAMP '2026-03-09 00:00:00')
SELECT d.server, d.database_id, d.name, d.recovery_model,
       max(b.start_time) FILTER (WHERE b.type = 'D') AS last_full,
       max(b.start_time) FILTER (WHERE b.type = 'I') AS last_diff,
       max(b.start_time) FILTER (WHERE b.type = 'L') AS last_log,
       CAST((epoch_us(TIMESTAMP '2026-03-09 00:00:00') - epoch_us(max(b.start_time) FILTER (WHERE b.type = 'D'))) // 3600000000 AS BIGINT) AS hours_since_full
FROM database_catalog d LEFT JOIN b ON b.server = d.server AND b.database_name = d.name
WHERE d.database_id <> 2 AND d.source_database_id IS NULL
GROUP BY ALL
