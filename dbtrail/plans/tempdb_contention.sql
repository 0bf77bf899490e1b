-- Page-latch waits on tempdb allocation pages with their page class.
WITH t AS (SELECT DISTINCT * FROM processes
           WHERE starts_with(wait_type, 'PAGELATCH_') AND regexp_full_match(coalesce(wait_resource, ''), '\d+:\d+:\d+')),
p AS (SELECT *, TRY_CAST(split_part(wait_resource, ':', 1) AS INTEGER) AS d,
             TRY_CAST(split_part(wait_resource, ':', 2) AS INTEGER) AS file_id,
             TRY_CAST(split_part(wait_resource, ':', 3) AS BIGINT) AS page_id FROM t)
SELECT server, snapshot_ts, session_id, ecid, wait_type, wait_time, wait_resource, file_id, page_id,
  CASE WHEN page_id = 1 OR page_id % 8088 = 0 THEN 'PFS'
       WHEN page_id = 2 OR page_id % 511232 = 0 THEN 'GAM'
       WHEN page_id = 3 OR (page_id - 1) % 511232 = 0 THEN 'SGAM' ELSE 'Other' END AS page_class
FROM p WHERE d = 2
