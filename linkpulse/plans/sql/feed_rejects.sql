-- Unusable feed records with the first reason that applies, in plain SQL (DuckDB).
WITH env AS (
    SELECT 'alarm_feed' AS feed, key, value, topic, "partition", "offset" FROM alarm_feed
    UNION ALL SELECT 'counter_feed', key, value, topic, "partition", "offset" FROM counter_feed
    UNION ALL SELECT 'capacity_feed', key, value, topic, "partition", "offset" FROM capacity_feed
    UNION ALL SELECT 'route_feed', key, value, topic, "partition", "offset" FROM route_feed
    UNION ALL SELECT 'traffic_feed', key, value, topic, "partition", "offset" FROM traffic_feed
),
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM env),
parsed AS (
    SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS jv,
           CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) END AS top
    FROM recs
),
checked AS (
    SELECT *,
        CASE feed
            WHEN 'alarm_feed' THEN json_type(jv, '$.severity') IS NOT NULL
            WHEN 'counter_feed' THEN json_type(jv, '$.bytes') IS NOT NULL
            WHEN 'route_feed' THEN coalesce(json_type(jv, '$.links') = 'NULL', false) OR (coalesce(
                json_type(jv, '$.links') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
                    json_extract(jv, '$.links[*]'),
                    lambda e: coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.key') = 'VARCHAR'
                         AND json_type(e, '$.dscp_value') = 'ARRAY', false))), true), false))
            WHEN 'capacity_feed' THEN coalesce(list_bool_and(list_transform(
                    json_extract(jv, '$[*]'),
                    lambda e: coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.linkname') = 'VARCHAR'
                         AND json_type(e, '$.avaiableIPrate') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false))), true)
            WHEN 'traffic_feed' THEN coalesce(list_bool_and(list_transform(
                    json_extract(jv, '$[*]'),
                    lambda e: coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.link') = 'VARCHAR'
                         AND json_type(e, '$.trafficclass') = 'ARRAY'
                         AND coalesce(list_bool_and(list_transform(json_extract(e, '$.trafficclass[*]'),
                             lambda c: coalesce(json_type(c) = 'OBJECT' AND json_type(c, '$.name') = 'VARCHAR'
                                  AND json_type(c, '$.expression') = 'VARCHAR'
                                  AND json_type(c, '$.cir') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                                  AND json_type(c, '$.mir') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false))), true), false))), true)
        END AS fields_ok
    FROM parsed
)
SELECT topic, "partition", "offset", reason FROM (
    SELECT topic, "partition", "offset",
        CASE
            WHEN value IS NULL THEN 'null_value'
            WHEN top IS NULL THEN 'not_json'
            WHEN top <> CASE WHEN feed IN ('capacity_feed', 'traffic_feed') THEN 'ARRAY' ELSE 'OBJECT' END THEN 'wrong_shape'
            WHEN NOT fields_ok THEN 'missing_field'
            WHEN feed = 'counter_feed' AND key IS NULL THEN 'null_key'
        END AS reason
    FROM checked
) WHERE reason IS NOT NULL
