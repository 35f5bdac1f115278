-- Alarm bursts per source split by five quiet minutes, in plain SQL (DuckDB).
WITH recs AS (
    SELECT DISTINCT ON ("partition", "offset") value, "partition", "offset", ts FROM alarm_feed
),
alarms AS (
    SELECT json_extract_string(value, '$.source') AS source, "partition", "offset", ts,
           CASE WHEN json_type(value, '$.severity') = 'VARCHAR'
                     AND json_extract_string(value, '$.severity') = 'Critical' THEN 1 ELSE 0 END AS severe
    FROM recs
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.severity') IS NOT NULL AND json_type(value, '$.source') = 'VARCHAR'
),
flagged AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 300000000
                   THEN 1 ELSE 0 END AS starts
    FROM alarms WINDOW w AS (PARTITION BY source ORDER BY ts, "partition", "offset")
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY source ORDER BY ts, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT source, min(ts) AS session_start, max(ts) + INTERVAL 300 SECOND AS session_end,
       count(*) AS alarms, sum(severe) AS severe
FROM numbered GROUP BY source, session
