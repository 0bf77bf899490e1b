-- (Nms)TYPE wait labels with page, page class or parallel-node suffixes.
WITH t AS (SELECT DISTINCT * FROM processes WHERE wait_type IS NOT NULL),
p AS (SELECT *, regexp_full_match(coalesce(wait_resource, ''), '\d+:\d+:\d+') AS is_page,
             TRY_CAST(split_part(wait_resource, ':', 1) AS INTEGER) AS d,
             TRY_CAST(split_part(wait_resource, ':', 2) AS INTEGER) AS f,
             TRY_CAST(split_part(wait_resource, ':', 3) AS BIGINT) AS pg,
             nullif(regexp_extract(wait_resource, 'nodeId=(\d+)', 1), '') AS node
      FROM t)
SELECT p.server, p.snapshot_ts, p.session_id, p.ecid,
  '(' || CAST(p.wait_time AS VARCHAR) || 'ms)' || p.wait_type ||
  CASE WHEN (starts_with(p.wait_type, 'PAGELATCH_') OR starts_with(p.wait_type, 'PAGEIOLATCH_')) AND p.is_page
            AND p.d IS NOT NULL AND p.f IS NOT NULL AND p.pg IS NOT NULL
       THEN ':' || coalesce(c.name, CAST(p.d AS VARCHAR)) || ':' || CAST(p.f AS VARCHAR) || '(' ||
            CASE WHEN p.pg = 1 OR p.pg % 8088 = 0 THEN 'PFS'
                 WHEN p.pg = 2 OR p.pg % 511232 = 0 THEN 'GAM'
                 WHEN p.pg = 3 OR (p.pg - 1) % 511232 = 0 THEN 'SGAM'
                 WHEN (p.pg - 6) % 511232 = 0 THEN 'DCM'
                 WHEN (p.pg - 7) % 511232 = 0 THEN 'BCM' ELSE '*' END || ')'
       WHEN p.wait_type IN ('CXPACKET', 'CXCONSUMER') AND p.node IS NOT NULL THEN ':' || p.node
       ELSE '' END AS label
FROM p LEFT JOIN database_catalog c ON c.server = p.server AND c.database_id = p.d
