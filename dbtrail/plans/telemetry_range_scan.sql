-- Thread snapshots of a two-day range with blank padding trimmed.
SELECT server, snapshot_ts, session_id, ecid, request_id, blocked, database_id, open_tran, stmt_start, stmt_end,
       lower(trim(status, ' ')) AS status, trim(cmd, ' ') AS cmd, trim(sql_handle, ' ') AS sql_handle,
       trim(host_name, ' ') AS host_name, trim(host_process, ' ') AS host_process,
       trim(login_name, ' ') AS login_name, trim(program_name, ' ') AS program_name,
       trim(wait_type, ' ') AS wait_type, trim(wait_resource, ' ') AS wait_resource,
       trim(nt_domain, ' ') AS nt_domain, trim(nt_username, ' ') AS nt_username,
       trim(net_address, ' ') AS net_address, wait_time, cpu, physical_io, memory_usage, login_time, last_batch
FROM processes
WHERE snapshot_ts >= TIMESTAMP '2026-03-03 00:00:00' AND snapshot_ts < TIMESTAMP '2026-03-05 00:00:00'
