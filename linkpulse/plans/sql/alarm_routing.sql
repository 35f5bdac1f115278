-- Routed alarms in plain SQL (DuckDB): severe exactly when severity is the text Critical.
WITH recs AS (
    SELECT DISTINCT ON ("partition", "offset") key, value, "partition", "offset" FROM alarm_feed
)
SELECT "partition", "offset", key AS record_key, value,
       CASE WHEN json_type(value, '$.severity') = 'VARCHAR'
                 AND json_extract_string(value, '$.severity') = 'Critical'
            THEN 'severealarms' ELSE 'nonseverealarms' END AS out_topic
FROM recs
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.severity') IS NOT NULL
