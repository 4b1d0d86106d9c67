-- Each address's events and its busiest 3,600 seconds (DuckDB).
WITH seen AS (
  SELECT DISTINCT event_id, ip, time_stamp FROM behavior_log WHERE ip IS NOT NULL
), ahead AS (
  SELECT ip, time_stamp, count(*) OVER (
    PARTITION BY ip ORDER BY time_stamp RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS n
  FROM seen
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY ip) AS events,
         row_number() OVER (PARTITION BY ip ORDER BY n DESC, time_stamp) AS place
  FROM ahead
)
SELECT ip, events, n AS peak_events, to_timestamp(time_stamp) AS peak_start FROM ranked WHERE place = 1
