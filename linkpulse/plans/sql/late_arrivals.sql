-- Records that arrived after a newer record of their partition, in plain SQL (DuckDB).
WITH env AS (
    SELECT DISTINCT topic, "partition", "offset", ts FROM (
        SELECT topic, "partition", "offset", ts FROM alarm_feed
        UNION ALL SELECT topic, "partition", "offset", ts FROM counter_feed
        UNION ALL SELECT topic, "partition", "offset", ts FROM capacity_feed
        UNION ALL SELECT topic, "partition", "offset", ts FROM route_feed
        UNION ALL SELECT topic, "partition", "offset", ts FROM traffic_feed)
),
scan AS (
    SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM env
)
SELECT topic, "partition", "offset", ts,
       CAST(floor((epoch_us(newest_before) - epoch_us(ts)) / 1000) AS BIGINT) AS lateness_ms
FROM scan WHERE newest_before > ts
