-- Windows where a class exceeded the MIR of the profile then in force, in plain SQL (DuckDB).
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
traffic_recs AS (
    SELECT DISTINCT ON ("partition", "offset") spoke, "partition", "offset", ts, value FROM traffic_feed
),
traffic_ok AS (
    SELECT * FROM traffic_recs
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(value, '$[*]'),
          lambda e: coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.link') = 'VARCHAR'
               AND json_type(e, '$.trafficclass') = 'ARRAY'
               AND coalesce(list_bool_and(list_transform(json_extract(e, '$.trafficclass[*]'),
                   lambda c: coalesce(json_type(c) = 'OBJECT' AND json_type(c, '$.name') = 'VARCHAR'
                        AND json_type(c, '$.expression') = 'VARCHAR'
                        AND json_type(c, '$.cir') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                        AND json_type(c, '$.mir') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false))), true),
               false))), true)
),
traffic_links AS (
    SELECT spoke, "partition", "offset", ts, i - 1 AS link_pos,
        json_extract_string(links[i], '$.link') AS link,
        list_transform(json_extract(links[i], '$.trafficclass[*]'), lambda c: struct_pack(
            name := json_extract_string(c, '$.name'),
            expression := json_extract_string(c, '$.expression'),
            cir := CASE json_type(c, '$.cir')
                WHEN 'VARCHAR' THEN coalesce(TRY_CAST(nullif(regexp_extract(json_extract_string(c, '$.cir'),
                        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE), 0.0)
                WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(c, '$.cir') = 'true' THEN 1.0 ELSE 0.0 END
                ELSE CAST(json_extract_string(c, '$.cir') AS DOUBLE) END,
            mir := CASE json_type(c, '$.mir')
                WHEN 'VARCHAR' THEN coalesce(TRY_CAST(nullif(regexp_extract(json_extract_string(c, '$.mir'),
                        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE), 0.0)
                WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(c, '$.mir') = 'true' THEN 1.0 ELSE 0.0 END
                ELSE CAST(json_extract_string(c, '$.mir') AS DOUBLE) END)) AS classes
    FROM (SELECT *, json_extract(value, '$[*]') AS links FROM traffic_ok) t,
         LATERAL (SELECT unnest(range(1, len(t.links) + 1)) AS i)
),
classes AS (
    SELECT DISTINCT ON ("partition", "offset", link, c.name) "partition", "offset", ts, link, c.name AS name, c.mir * 1e6 AS mir_bps
    FROM (SELECT *, unnest(classes) AS c, generate_subscripts(classes, 1) AS class_pos FROM traffic_links)
    ORDER BY "partition", "offset", link, c.name, link_pos, class_pos
),
events AS (
    SELECT link, name, ts, 0 AS rnk, "partition", "offset", mir_bps, NULL AS key, NULL AS window_start,
           NULL AS direction, NULL AS throughput_bps FROM classes
    UNION ALL
    SELECT link, trafficClass, window_start, 1, NULL, NULL, NULL, key, window_start, direction, throughput_bps
    FROM rates WHERE link IS NOT NULL AND trafficClass IS NOT NULL
),
scanned AS (
    SELECT *, last_value(mir_bps IGNORE NULLS) OVER (PARTITION BY link, name ORDER BY ts, rnk, "partition", "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mir_in_force
    FROM events
)
SELECT key, window_start, link, name AS trafficClass, direction, throughput_bps, mir_in_force AS mir_bps
FROM scanned WHERE rnk = 1 AND mir_in_force IS NOT NULL AND throughput_bps > mir_in_force
