-- Channel-group profiles per traffic message (total = sum), in plain SQL (DuckDB).
WITH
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
snapshot_events AS (
    SELECT spoke, ts, 0 AS rnk, "partition", "offset", entries, NULL AS is_traffic FROM capacity
    UNION ALL
    SELECT DISTINCT spoke, ts, 2, "partition", "offset", NULL, true FROM traffic_ok
),
snapshots AS (
    SELECT spoke, "partition", "offset",
        last_value(entries IGNORE NULLS) OVER (PARTITION BY spoke ORDER BY ts, rnk, "partition", "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS entries,
        count(entries) OVER (PARTITION BY spoke ORDER BY ts, rnk, "partition", "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) > 0 AS has_capacity,
        is_traffic
    FROM snapshot_events
),
route_events AS (
    SELECT spoke, link, ts, 1 AS rnk, "partition", "offset", pos, dscps, NULL::INT AS link_pos FROM route_entries
    UNION ALL
    SELECT spoke, link, ts, 2, "partition", "offset", link_pos, NULL, link_pos FROM traffic_links
),
routed AS (
    SELECT "partition", "offset", link_pos,
        last_value(dscps IGNORE NULLS) OVER (PARTITION BY spoke, link ORDER BY ts, rnk, "partition", "offset", pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dscps,
        rnk
    FROM route_events
),
links AS (
    SELECT l.*, s.has_capacity, coalesce(s.entries, []) AS entries, coalesce(r.dscps, []) AS dscps
    FROM traffic_links l
    JOIN snapshots s ON s.is_traffic AND s."partition" = l."partition" AND s."offset" = l."offset"
    JOIN routed r ON r.rnk = 2 AND r."partition" = l."partition" AND r."offset" = l."offset" AND r.link_pos = l.link_pos
),
kept AS (
    SELECT *, list_filter(list_transform(classes, lambda c, i: struct_pack(name := c.name, expression := c.expression,
                   cir := c.cir, mir := c.mir, class_pos := i - 1)),
               lambda c: len(list_filter(dscps, lambda d: suffix(c.expression, 'dscp ' || d))) > 0) AS kept_list
    FROM links
),
groups AS (
    SELECT *,
        coalesce(list_sum(list_transform(kept_list, lambda c: c.cir)), 0.0) * 1e6 AS link_cir,
        greatest(0.0, coalesce(list_max(list_transform(kept_list, lambda c: c.mir)), 0.0)) * 1e6 AS link_mir,
        coalesce(list_filter(entries, lambda e: e.linkname = link)[-1].rate, 0.0) AS rate
    FROM kept
),
weighted AS (
    SELECT *, coalesce(list_sum(list_transform(entries, lambda e: e.rate)), 0.0) AS total FROM groups
),
members AS (
    SELECT *, list_transform(kept_list, lambda c: struct_pack(
        chan_name := c.name,
        weight := CASE WHEN link_cir <> 0 AND rate <> 0 THEN (c.cir * 1e6 / link_cir) * (total / rate) * 100 END,
        mir := c.mir,
        class_pos := c.class_pos)) AS member_list
    FROM weighted
),
messages AS (
    SELECT DISTINCT spoke, "partition", "offset", ts FROM traffic_ok
),
snap AS (
    SELECT "partition", "offset", has_capacity FROM snapshots WHERE is_traffic
)
SELECT m.spoke, m."partition", m."offset", m.ts, s.has_capacity,
       coalesce(list(struct_pack(groupname := g.link, cir := least(g.link_cir, g.rate), mir := least(g.link_mir, g.rate),
                channel_group := list_transform(g.member_list, lambda x: struct_pack(chan_name := x.chan_name, weight := x.weight, mir := x.mir))
               ) ORDER BY g.link_pos) FILTER (WHERE g.link_pos IS NOT NULL), []) AS channel_groups
FROM messages m
JOIN snap s ON s."partition" = m."partition" AND s."offset" = m."offset"
LEFT JOIN members g ON g."partition" = m."partition" AND g."offset" = m."offset"
GROUP BY ALL
