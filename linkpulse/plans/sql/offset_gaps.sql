-- Completeness of every feed partition, in plain SQL (DuckDB).
WITH env AS (
    SELECT topic, "partition", "offset" FROM alarm_feed
    UNION ALL SELECT topic, "partition", "offset" FROM counter_feed
    UNION ALL SELECT topic, "partition", "offset" FROM capacity_feed
    UNION ALL SELECT topic, "partition", "offset" FROM route_feed
    UNION ALL SELECT topic, "partition", "offset" FROM traffic_feed
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies
FROM env GROUP BY topic, "partition"
