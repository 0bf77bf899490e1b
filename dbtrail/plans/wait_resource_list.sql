-- Waited-on resources per session, without exchange and dataset-parent entries.
WITH t AS (SELECT DISTINCT server, snapshot_ts, session_id, wait_resource FROM processes
           WHERE wait_resource IS NOT NULL AND wait_resource <> ''
             AND NOT starts_with(wait_resource, 'exchangeEvent id=')
             AND NOT starts_with(wait_resource, 'ACCESS_METHODS_DATASET_PARENT'))
SELECT server, snapshot_ts, session_id,
       string_agg('(' || wait_resource || ')', ',' ORDER BY '(' || wait_resource || ')' COLLATE "C") AS wait_resources
FROM t GROUP BY ALL
