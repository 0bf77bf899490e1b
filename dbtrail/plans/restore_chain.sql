-- Restore chain per database: last full, last differential on it, later logs.
WITH f AS (SELECT server, database_name, max(last_lsn) AS full_lsn FROM backups WHERE type = 'D' GROUP BY ALL),
i AS (SELECT b.server, b.database_name, max(b.last_lsn) AS diff_lsn FROM backups b JOIN f USING (server, database_name)
      WHERE b.type = 'I' AND b.first_lsn >= f.full_lsn GROUP BY ALL),
base AS (SELECT f.*, i.diff_lsn, coalesce(i.diff_lsn, f.full_lsn) AS base_lsn FROM f LEFT JOIN i USING (server, database_name)),
chain AS (
  SELECT b.* FROM backups b JOIN base USING (server, database_name)
  WHERE b.last_lsn = base.full_lsn OR b.last_lsn = base.diff_lsn
     OR b.last_lsn IN (SELECT l.last_lsn FROM backups l WHERE l.server = b.server AND l.database_name = b.database_name
                       AND l.type = 'L' AND l.first_lsn >= base.base_lsn)
)
SELECT c.server, c.database_name, c.backup_set_id, m.device,
       CASE c.type WHEN 'D' THEN 'Full' WHEN 'I' THEN 'Differential' WHEN 'L' THEN 'Transaction Log' END AS backup_type,
       c.recovery_model, c.backup_size // 1000000 AS size_mb,
       CAST(epoch(date_trunc('second', c.finish_time)) - epoch(date_trunc('second', c.start_time)) AS BIGINT) AS seconds,
       c.start_time, c.first_lsn, c.last_lsn
FROM chain c JOIN (SELECT DISTINCT * FROM media) m ON m.server = c.server AND m.media_set_id = c.media_set_id
