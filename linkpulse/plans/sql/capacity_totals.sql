-- Entry count and totals of every accepted capacity snapshot, in plain SQL (DuckDB).
WITH capacity_ok AS (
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
)
SELECT DISTINCT ON ("partition", "offset") spoke, "partition", "offset", ts, len(entries) AS entries,
       coalesce(list_sum(list_transform(entries, lambda e: e.rate)), 0.0) AS total_sum,
       coalesce(entries[1].rate * len(entries), 0.0) AS total_first
FROM capacity
