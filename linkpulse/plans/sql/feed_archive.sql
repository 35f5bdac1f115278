-- All feed records once each with their UTC hour, in plain SQL (DuckDB).
WITH env AS (
    SELECT key, value, topic, "partition", "offset", ts, NULL::VARCHAR AS spoke FROM alarm_feed
    UNION ALL SELECT key, value, topic, "partition", "offset", ts, NULL::VARCHAR FROM counter_feed
    UNION ALL SELECT key, value, topic, "partition", "offset", ts, spoke FROM capacity_feed
    UNION ALL SELECT key, value, topic, "partition", "offset", ts, spoke FROM route_feed
    UNION ALL SELECT key, value, topic, "partition", "offset", ts, spoke FROM traffic_feed
)
SELECT DISTINCT ON (topic, "partition", "offset") key AS record_key, value, topic, "partition", "offset", ts, spoke,
       date_trunc('hour', ts) AS hour
FROM env
