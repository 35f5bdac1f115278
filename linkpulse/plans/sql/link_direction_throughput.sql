-- Throughput per link, direction and window, summed over classes, in plain SQL (DuckDB).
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
    SELECT key, "partition", "offset",
           CASE WHEN json_type(value, '$.trafficClass') = 'VARCHAR' THEN json_extract_string(value, '$.trafficClass') END AS trafficClass,
           CASE WHEN json_type(value, '$.link') = 'VARCHAR' THEN json_extract_string(value, '$.link') END AS link,
           CASE WHEN json_type(value, '$.direction') = 'VARCHAR' THEN json_extract_string(value, '$.direction') END AS direction,
           CASE json_type(value, '$.bytes')
               WHEN 'VARCHAR' THEN coalesce(TRY_CAST(nullif(regexp_extract(json_extract_string(value, '$.bytes'),
                        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE), 0.0)
               WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(value, '$.bytes') = 'true' THEN 1.0 ELSE 0.0 END
               WHEN 'NULL' THEN 0.0 WHEN 'OBJECT' THEN 0.0 WHEN 'ARRAY' THEN 0.0
               ELSE CAST(json_extract_string(value, '$.bytes') AS DOUBLE)
           END AS bytes,
           to_timestamp(floor(epoch_ms(ts) / 10000) * 10) AS window_start
    FROM ok
),
windows AS (
    SELECT key, window_start, min(bytes) AS min_bytes, max(bytes) AS max_bytes,
           arg_max(struct_pack(trafficClass, link, direction), row("partition", "offset")) AS labels
    FROM samples GROUP BY key, window_start
),
rates AS (
SELECT key, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       labels.trafficClass AS trafficClass, labels.link AS link, labels.direction AS direction,
       (max_bytes - min_bytes) * 8.0 / 10.0 AS throughput_bps,
       concat_ws('-', coalesce(labels.link, 'null'), coalesce(labels.trafficClass, 'null'),
                 coalesce(labels.direction, 'null')) AS result_key
FROM windows
),
totals AS (
    SELECT link, direction, window_start, count(*) AS series, sum(throughput_bps) AS throughput_bps
    FROM rates WHERE link IS NOT NULL AND direction IS NOT NULL GROUP BY ALL
)
SELECT * FROM totals
