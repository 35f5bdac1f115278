-- Severity values carried by alarm objects, in plain SQL (DuckDB).
WITH recs AS (
    SELECT DISTINCT ON ("partition", "offset") value FROM alarm_feed
)
SELECT CASE WHEN json_type(value, '$."severity"') = 'VARCHAR' THEN json_extract_string(value, '$."severity"') END AS severity, json_type(value, '$.severity') IS NOT NULL AS present, count(*) AS records
FROM recs WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
GROUP BY ALL
