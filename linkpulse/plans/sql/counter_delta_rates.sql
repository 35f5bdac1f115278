-- Per-sample bit rates between consecutive samples of a series, in plain SQL (DuckDB).
WITH recs AS (
    SELECT DISTINCT ON ("partition", "offset") key, value, "partition", "offset", ts
    FROM counter_feed
),
ok AS (
    SELECT * FROM recs
    WHERE key IS NOT NULL AND value IS NOT NULL AND json_valid(value)
      AND json_type(value) = 'OBJECT' AND json_type(value, '$.bytes') IS NOT NULL
),
samples AS (
    SELECT key, "partition", "offset", ts,
           CASE WHEN json_type(value, '$.trafficClass') = 'VARCHAR' THEN json_extract_string(value, '$.trafficClass') END AS trafficClass,
           CASE WHEN json_type(value, '$.link') = 'VARCHAR' THEN json_extract_string(value, '$.link') END AS link,
           CASE WHEN json_type(value, '$.direction') = 'VARCHAR' THEN json_extract_string(value, '$.direction') END AS direction,
           CASE json_type(value, '$.bytes')
               WHEN 'VARCHAR' THEN coalesce(TRY_CAST(nullif(regexp_extract(json_extract_string(value, '$.bytes'),
                        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE), 0.0)
               WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(value, '$.bytes') = 'true' THEN 1.0 ELSE 0.0 END
               WHEN 'NULL' THEN 0.0 WHEN 'OBJECT' THEN 0.0 WHEN 'ARRAY' THEN 0.0
               ELSE CAST(json_extract_string(value, '$.bytes') AS DOUBLE)
           END AS bytes
    FROM ok
),
prev AS (
    SELECT *, lag(ts) OVER w AS prev_ts, lag(bytes) OVER w AS prev_bytes
    FROM samples WINDOW w AS (PARTITION BY key ORDER BY ts, "partition", "offset")
)
SELECT key, "partition", "offset", ts, prev_ts,
       CASE WHEN bytes - prev_bytes >= 0 THEN bytes - prev_bytes ELSE bytes END * 8.0
           / ((epoch_us(ts) - epoch_us(prev_ts)) / 1e6) AS bps
FROM prev WHERE prev_ts < ts
