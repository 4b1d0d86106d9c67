-- Hourly lines and revenue of sale lines by event time (DuckDB).
SELECT to_timestamp(CAST(floor(time_stamp / 3600) * 3600 AS BIGINT)) AS window_start, count(*) AS lines,
       CAST(sum(CAST(total_price AS DECIMAL(28,2))) AS DOUBLE) AS revenue
FROM sale_lines GROUP BY ALL
