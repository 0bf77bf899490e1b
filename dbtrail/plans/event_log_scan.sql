-- Error events with UTC time, number and decoded message.
WITH e AS (SELECT DISTINCT * FROM event_log WHERE event_name = 'error_reported'),
x AS (SELECT *, regexp_extract(event_data, '<data name="error_number">((?:[^<]|<[^/]|</[^d])*)</data>', 1) AS num_el,
             regexp_matches(event_data, '<data name="error_number">.*?</data>') AS has_num,
             regexp_matches(event_data, '<data name="message">.*?</data>') AS has_msg,
             regexp_extract(event_data, '<data name="message"><value>([^<]*)</value>', 1) AS msg
      FROM e)
SELECT server, file_name, file_offset,
       TRY_CAST(rtrim(regexp_extract(event_data, '^\s*<event\b[^>]*?\stimestamp="([^"]*)"', 1), 'Z') AS TIMESTAMP) AS event_utc,
       CASE WHEN has_num THEN TRY_CAST(regexp_extract(event_data, '<data name="error_number"><value>([^<]*)</value>', 1) AS INTEGER) END AS error_number,
       CASE WHEN has_msg AND regexp_matches(event_data, '<data name="message"><value>[^<]*</value>')
            THEN replace(replace(replace(replace(replace(msg, '&apos;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') END AS message
FROM x
