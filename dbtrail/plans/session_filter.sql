-- User sessions kept by the activity report's default filter.
SELECT server, snapshot_ts, session_id, request_id, lower(trim(status)) AS status, login_name,
       rtrim(program_name, ' ') AS program_name
FROM (SELECT DISTINCT * FROM processes WHERE ecid = 0)
WHERE host_process IS NOT NULL
  AND (lower(trim(status)) <> 'sleeping' OR open_tran > 0)
  AND (program_name IS NULL OR NOT starts_with(lower(program_name), 'sqlagent - '))
