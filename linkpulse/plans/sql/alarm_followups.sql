-- Kinds of faults that follow each other at a source within 300 s, pair by pair, in plain SQL (DuckDB).
WITH recs AS (
    SELECT DISTINCT ON ("partition", "offset") value, "partition", "offset", ts FROM alarm_feed
),
alarms AS (
    SELECT "partition" AS p, "offset" AS o, ts,
           CASE WHEN json_type(value, '$."source"') = 'VARCHAR' THEN json_extract_string(value, '$."source"') END AS source,
           CASE WHEN json_type(value, '$."name"') = 'VARCHAR' THEN json_extract_string(value, '$."name"') END AS name
    FROM recs
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.severity') IS NOT NULL
),
named AS (
    SELECT * FROM alarms WHERE source IS NOT NULL AND name IS NOT NULL
),
pairs AS (
    SELECT a.name AS a_name, b.name AS b_name, (a.p, a.o) AS a_id, (b.p, b.o) AS b_id
    FROM named a JOIN named b ON a.source = b.source AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 300 SECONDS
),
followed AS (
    SELECT a_name AS name, b_name AS next_name, count(DISTINCT a_id) AS followed FROM pairs GROUP BY ALL
),
preceded AS (
    SELECT b_name AS name, a_name AS next_name, count(DISTINCT b_id) AS preceded FROM pairs GROUP BY ALL
),
totals AS (
    SELECT name, count(*) AS alarms FROM named GROUP BY name
)
SELECT name, next_name, alarms, followed, coalesce(preceded, 0) AS preceded
FROM followed JOIN totals USING (name) LEFT JOIN preceded USING (name, next_name)
