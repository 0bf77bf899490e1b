-- Mean outcome duration per job in seconds, rounded half up to two decimals.
WITH o AS (SELECT server, job_id,
                  (run_duration // 10000) * 3600 + (run_duration % 10000 // 100) * 60 + run_duration % 100 AS secs
           FROM job_history WHERE step_id = 0)
SELECT server, job_id, count(*) AS runs,
       CAST((sum(secs) * 200 + count(*)) // (2 * count(*)) AS DECIMAL(38, 0)) * 0.01::DECIMAL(3, 2) AS avg_duration_s
FROM o GROUP BY ALL
