-- Recent failures of 'sync' jobs on servers in the fleet scope.
WITH scope AS (SELECT DISTINCT server FROM jobs WHERE contains(lower(name), 'sync') AND NOT contains(lower(server), 'west')),
f AS (
  SELECT server, job_id,
         make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100, run_time // 10000, run_time // 100 % 100, run_time % 100) AS at
  FROM job_history WHERE step_id = 0 AND run_status = 0
)
SELECT f.server, f.job_id, trim(j.name) AS job_name, count(*) AS failures, max(f.at) AS last_failure
FROM f JOIN jobs j USING (server, job_id)
WHERE f.at > TIMESTAMP '2026-03-09 00:00:00' - INTERVAL 2 DAY AND f.at <= TIMESTAMP '2026-03-09 00:00:00'
  AND contains(lower(rtrim(j.name)), 'sync') AND f.server IN (SELECT server FROM scope)
GROUP BY ALL
