-- Routed alarms per source, UTC hour and output, in plain SQL (DuckDB).
WITH recs AS (
    SELECT DISTINCT ON ("partition", "offset") key, value, "partition", "offset", ts FROM alarm_feed
),
alarms AS (
    SELECT "partition", "offset", ts, CASE WHEN json_type(value, '$."id"') = 'VARCHAR' THEN json_extract_string(value, '$."id"') END AS alarm_id, CASE WHEN json_type(value, '$."source"') = 'VARCHAR' THEN json_extract_string(value, '$."source"') END AS source, CASE WHEN json_type(value, '$."name"') = 'VARCHAR' THEN json_extract_string(value, '$."name"') END AS name,
           CASE WHEN json_type(value, '$."severity"') = 'VARCHAR' THEN json_extract_string(value, '$."severity"') END AS severity, CASE WHEN json_type(value, '$."time"') = 'VARCHAR' THEN json_extract_string(value, '$."time"') END AS event_time, CASE WHEN json_type(value, '$."time-zone"') = 'VARCHAR' THEN json_extract_string(value, '$."time-zone"') END AS time_zone,
           CASE WHEN json_type(value, '$."message"') = 'VARCHAR' THEN json_extract_string(value, '$."message"') END AS message,
           CASE WHEN json_type(value, '$.suppress') = 'BOOLEAN' THEN json_extract_string(value, '$.suppress') = 'true' END AS suppress
    FROM recs
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.severity') IS NOT NULL
)
SELECT source, date_trunc('hour', ts) AS hour,
       CASE WHEN severity = 'Critical' THEN 'severealarms' ELSE 'nonseverealarms' END AS out_topic,
       count(*) AS alarms
FROM alarms GROUP BY ALL
