SELECT DISTINCT
    server,
    TRY_CAST(regexp_extract(record, '<Record(?:\s[^>]*)?\sid="\s*(-?\d+)\s*"', 1) AS BIGINT) AS record_id,
    snapshot_ts - to_milliseconds(ms_ticks - record_ticks) AS event_time,
    TRY_CAST(regexp_extract(record, '<ProcessUtilization>\s*(-?\d+)\s*</ProcessUtilization>', 1) AS INTEGER) AS process_cpu,
    100 - TRY_CAST(regexp_extract(record, '<SystemIdle>\s*(-?\d+)\s*</SystemIdle>', 1) AS INTEGER) AS total_cpu
FROM scheduler_monitor
WHERE regexp_matches(record, '<SystemHealth[\s/>]')
