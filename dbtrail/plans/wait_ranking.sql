-- Wait counters of every snapshot ranked by wait time.
SELECT *, CAST(row_number() OVER (PARTITION BY server, snapshot_ts ORDER BY wait_time_ms DESC, wait_type) AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM wait_stats)
