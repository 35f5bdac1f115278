-- The counter feed with redelivered copies removed, in plain SQL (DuckDB).
SELECT DISTINCT ON (topic, "partition", "offset") key AS record_key, value, topic, "partition", "offset", ts
FROM counter_feed
