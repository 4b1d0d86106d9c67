-- Events and visitors per ten-minute event-time window and event type (DuckDB).
SELECT to_timestamp(CAST(floor(time_stamp / 600) * 600 AS BIGINT)) AS window_start, collection,
       count(DISTINCT event_id) AS events, count(DISTINCT ip) AS visitors
FROM behavior_log GROUP BY ALL
