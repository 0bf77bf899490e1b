-- Daily runs and failures per job.
WITH h AS (SELECT *, make_date(run_date // 10000, run_date // 100 % 100, run_date % 100) AS day FROM job_history),
o AS (SELECT server, job_id, day, count(*) AS runs, count(*) FILTER (WHERE run_status = 0) AS failed,
             count(*) FILTER (WHERE run_status = 2) AS retried, count(*) FILTER (WHERE run_status = 3) AS cancelled
      FROM h WHERE step_id = 0 GROUP BY ALL),
s AS (SELECT server, job_id, day, count(*) AS failed_steps FROM h WHERE step_id > 0 AND run_status = 0 GROUP BY ALL)
SELECT o.server, o.job_id, o.day, rtrim(j.name, ' ') AS job_name, o.runs, o.failed, o.retried, o.cancelled,
       coalesce(s.failed_steps, 0) AS failed_steps
FROM o LEFT JOIN s USING (server, job_id, day) LEFT JOIN jobs j USING (server, job_id)
