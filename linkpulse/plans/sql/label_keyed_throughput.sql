-- Throughput per 10-second window, grouped by the labels in the payload, in plain SQL (DuckDB).
WITH recs AS (
    SELECT DISTINCT ON ("partition", "offset") value, ts FROM counter_feed
),
samples AS (
    SELECT CASE WHEN json_type(value, '$.link') = 'VARCHAR' THEN json_extract_string(value, '$.link') ELSE 'null' END
           || '-' || CASE WHEN json_type(value, '$.trafficClass') = 'VARCHAR' THEN json_extract_string(value, '$.trafficClass') ELSE 'null' END
           || '-' || CASE WHEN json_type(value, '$.direction') = 'VARCHAR' THEN json_extract_string(value, '$.direction') ELSE 'null' END AS series,
           time_bucket(INTERVAL 10 SECONDS, ts) AS window_start,
           CASE json_type(value, '$.bytes')
               WHEN 'VARCHAR' THEN coalesce(TRY_CAST(nullif(regexp_extract(json_extract_string(value, '$.bytes'),
                        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE), 0.0)
               WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(value, '$.bytes') = 'true' THEN 1.0 ELSE 0.0 END
               WHEN 'NULL' THEN 0.0 WHEN 'OBJECT' THEN 0.0 WHEN 'ARRAY' THEN 0.0
               ELSE CAST(json_extract_string(value, '$.bytes') AS DOUBLE)
           END AS bytes
    FROM recs
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.bytes') IS NOT NULL
)
SELECT series, window_start, window_start + INTERVAL 10 SECONDS AS window_end, count(*) AS samples,
       (max(bytes) - min(bytes)) * 8 / 10 AS throughput_bps
FROM samples GROUP BY series, window_start
