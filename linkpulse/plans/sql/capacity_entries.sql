-- One row per entry of each accepted capacity snapshot, in plain SQL (DuckDB).
WITH traffic_recs AS (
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
capacity_ok AS (
    SELECT * FROM capacity_feed
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(value, '$[*]'),
          lambda e: coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.linkname') = 'VARCHAR'
               AND json_type(e, '$.avaiableIPrate') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false))), true)
),
capacity AS (
    SELECT spoke, "partition", "offset", ts,
        list_transform(json_extract(value, '$[*]'), lambda e: struct_pack(
            linkname := json_extract_string(e, '$.linkname'),
            rate := CASE json_type(e, '$.avaiableIPrate')
                WHEN 'VARCHAR' THEN coalesce(TRY_CAST(nullif(regexp_extract(json_extract_string(e, '$.avaiableIPrate'),
                        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE), 0.0)
                WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(e, '$.avaiableIPrate') = 'true' THEN 1.0 ELSE 0.0 END
                ELSE CAST(json_extract_string(e, '$.avaiableIPrate') AS DOUBLE) END)) AS entries
    FROM capacity_ok
),
routes_ok AS (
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
route_entries AS (
    SELECT spoke, "partition", "offset", ts, i - 1 AS pos,
        json_extract_string(links[i], '$.key') AS link,
        list_transform(json_extract(links[i], '$.dscp_value[*]'),
            lambda d: CASE WHEN json_type(d) = 'VARCHAR' THEN json_extract_string(d, '$') ELSE d::VARCHAR END) AS dscps
    FROM (SELECT *, unnest(range(1, len(links) + 1)) AS i FROM route_links)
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
cap AS (SELECT DISTINCT ON ("partition", "offset") * FROM capacity)
SELECT spoke, "partition", "offset", ts, i - 1 AS pos, entries[i].linkname AS linkname, entries[i].rate AS rate
FROM (SELECT *, unnest(range(1, len(entries) + 1)) AS i FROM cap)
