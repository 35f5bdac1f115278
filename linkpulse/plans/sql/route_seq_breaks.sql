-- Route messages whose seq does not follow the previous one of their site, in plain SQL (DuckDB).
WITH routes_ok AS (
    SELECT * FROM route_feed
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND (coalesce(json_type(value, '$.links') = 'NULL', false) OR coalesce(
          json_type(value, '$.links') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(value, '$.links[*]'),
              lambda e: coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.key') = 'VARCHAR'
                   AND json_type(e, '$.dscp_value') = 'ARRAY', false))), true), false))
),
route_links AS (
    SELECT spoke, "partition", "offset", ts,
        CASE WHEN json_type(value, '$.links') = 'ARRAY' THEN json_extract(value, '$.links[*]') ELSE [] END AS links
    FROM routes_ok
),
msgs AS (
    SELECT DISTINCT ON ("partition", "offset") spoke, "partition", "offset", ts,
           CASE WHEN json_type(value, '$.seq') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.seq') AS BIGINT) END AS seq
    FROM routes_ok
),
prev AS (
    SELECT *, lag(seq) OVER (PARTITION BY spoke ORDER BY ts, "partition", "offset") AS prev_seq,
           row_number() OVER (PARTITION BY spoke ORDER BY ts, "partition", "offset") AS n
    FROM msgs WHERE seq IS NOT NULL
)
SELECT spoke, "partition", "offset", ts, prev_seq, seq,
       CASE WHEN seq = 1 THEN 'restart' WHEN seq = prev_seq THEN 'repeat' WHEN seq < prev_seq THEN 'backward' ELSE 'gap' END AS kind
FROM prev WHERE n > 1 AND seq <> prev_seq + 1
