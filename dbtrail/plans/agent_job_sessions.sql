-- Sessions attributed to scheduled agent jobs and steps.
WITH m AS (SELECT DISTINCT * FROM processes WHERE ecid = 0
           AND regexp_matches(program_name, 'Job 0x[0-9A-Fa-f]{32} : Step \d+')),
x AS (SELECT server, snapshot_ts, session_id,
             regexp_extract(program_name, 'Job 0x([0-9A-Fa-f]{32}) : Step (\d+)', 1) AS h,
             TRY_CAST(regexp_extract(program_name, 'Job 0x([0-9A-Fa-f]{32}) : Step (\d+)', 2) AS INTEGER) AS step_id
      FROM m),
j AS (SELECT server, snapshot_ts, session_id, step_id,
             upper(h[7:8] || h[5:6] || h[3:4] || h[1:2] || '-' || h[11:12] || h[9:10] || '-' ||
                   h[15:16] || h[13:14] || '-' || h[17:20] || '-' || h[21:32]) AS job_id
      FROM x)
SELECT j.server, j.snapshot_ts, j.session_id, j.job_id, j.step_id, jobs.name AS job_name
FROM j LEFT JOIN (SELECT DISTINCT server, job_id, name FROM jobs) AS jobs USING (server, job_id)
