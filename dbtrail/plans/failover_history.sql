-- Replica state changes with UTC and New York local time.
WITH e AS (SELECT DISTINCT * FROM event_log WHERE event_name = 'availability_replica_state_change'),
x AS (SELECT *, TRY_CAST(rtrim(regexp_extract(event_data, '^\s*<event\b[^>]*?\stimestamp="([^"]*)"', 1), 'Z') AS TIMESTAMP) AS event_utc FROM e)
SELECT server, file_name, file_offset, event_utc,
       CAST(timezone('America/New_York', timezone('UTC', event_utc)) AS TIMESTAMP) AS event_local,
       nullif(regexp_extract(event_data, '<data name="availability_group_name"><value>([^<]*)</value></data>', 1), '') AS group_name,
       nullif(regexp_extract(event_data, '<data name="availability_replica_name"><value>([^<]*)</value></data>', 1), '') AS replica_name,
       nullif(regexp_extract(event_data, '<data name="previous_state"><value>[^<]*</value><text>([^<]*)</text></data>', 1), '') AS previous_state,
       nullif(regexp_extract(event_data, '<data name="current_state"><value>[^<]*</value><text>([^<]*)</text></data>', 1), '') AS current_state
FROM x
