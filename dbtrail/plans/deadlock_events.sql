-- Deadlock reports with UTC and New York local time and the raw graph.
WITH e AS (SELECT DISTINCT * FROM event_log WHERE event_name = 'xml_deadlock_report'),
x AS (SELECT *, TRY_CAST(rtrim(regexp_extract(event_data, '^\s*<event\b[^>]*?\stimestamp="([^"]*)"', 1), 'Z') AS TIMESTAMP) AS event_utc,
             CASE WHEN regexp_matches(event_data, '</event>\s*$') THEN nullif(regexp_extract(event_data, '(<deadlock>.*?</deadlock>)', 1), '') END AS deadlock_graph
      FROM e)
SELECT server, file_name, file_offset, event_utc,
       CAST(timezone('America/New_York', timezone('UTC', event_utc)) AS TIMESTAMP) AS event_local,
       deadlock_graph,
       CAST(coalesce(len(regexp_extract_all(deadlock_graph, '<victimProcess\b')), 0) AS INTEGER) AS victim_count
FROM x
