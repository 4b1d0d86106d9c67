-- Events and visitors per UTC hour of day, day of week and event type (DuckDB).
SELECT CAST(floor((time_stamp % 86400) / 3600) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(CAST(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS DATE)) + 1 AS INTEGER) AS day_of_week,
       collection, count(DISTINCT event_id) AS events, count(DISTINCT ip) AS visitors
FROM behavior_log GROUP BY ALL
