-- Lock kind and ids parsed from recorded wait resources.
WITH r AS (SELECT DISTINCT server, snapshot_ts, session_id, database_name, wait_resources
           FROM blocking_history WHERE wait_resources IS NOT NULL)
SELECT *,
  nullif(regexp_extract(wait_resources, '^[^(]*\(\s*(\w+)', 1), '') AS lock_kind,
  CASE WHEN contains(wait_resources, 'dbid=') THEN TRY_CAST(regexp_extract(wait_resources, 'dbid=([^ )]*)', 1) AS INTEGER) END AS dbid,
  CASE WHEN contains(wait_resources, 'hobtid=') THEN TRY_CAST(regexp_extract(wait_resources, 'hobtid=([^ )]*)', 1) AS BIGINT) END AS hobt_id,
  CASE WHEN contains(wait_resources, 'objid=') THEN TRY_CAST(regexp_extract(wait_resources, 'objid=([^ )]*)', 1) AS BIGINT) END AS object_id,
  CASE WHEN contains(wait_resources, 'fileid=') THEN TRY_CAST(regexp_extract(wait_resources, 'fileid=([^ )]*)', 1) AS INTEGER) END AS file_id,
  CASE WHEN contains(wait_resources, 'pageid=') THEN TRY_CAST(regexp_extract(wait_resources, 'pageid=([^ )]*)', 1) AS BIGINT) END AS page_id,
  CASE WHEN contains(wait_resources, 'subresource=') THEN regexp_extract(wait_resources, 'subresource=([^ )]*)', 1) END AS subresource
FROM r
