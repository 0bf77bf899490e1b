-- One representative wait and blocker per request.
WITH t AS (
  SELECT DISTINCT * FROM processes
), b AS (
  SELECT server, snapshot_ts, session_id, request_id,
         (wait_type IS NOT DISTINCT FROM 'CXPACKET') OR wait_time IS NULL OR wait_time = 0 AS blank,
         wait_type, wait_resource, wait_time,
         CASE WHEN blocked = session_id THEN 0 ELSE blocked END AS blocking_session_id
  FROM t
), c AS (
  SELECT server, snapshot_ts, session_id, request_id,
         CASE WHEN blank THEN NULL ELSE wait_type END AS wait_type,
         CASE WHEN blank THEN NULL ELSE wait_resource END AS wait_resource,
         CASE WHEN blank THEN 0 ELSE wait_time END AS wait_time,
         blocking_session_id
  FROM b
)
SELECT server, snapshot_ts, session_id, request_id, wait_type, wait_resource, wait_time, blocking_session_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY server, snapshot_ts, session_id, request_id ORDER BY
    coalesce(starts_with(wait_type, 'LCK_'), false) DESC, wait_time DESC NULLS LAST,
    blocking_session_id DESC NULLS LAST, wait_type ASC NULLS LAST, wait_resource ASC NULLS LAST) AS rn
  FROM c) WHERE rn = 1
