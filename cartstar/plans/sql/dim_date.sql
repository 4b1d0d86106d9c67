-- Date dimension (DuckDB): calendar attributes of every UTC date with events.
WITH days AS (
  SELECT DISTINCT CAST(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS DATE) AS d
  FROM behavior_log
)
SELECT strftime(d, '%Y%m%d') AS date_key, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       dayname(d) AS day_of_week_string,
       ['Sun', 'Mon', 'Tues', 'Wed', 'Thu', 'Fri', 'Sat'][dayofweek(d) + 1] AS day_of_week_short,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS is_weekday_or_weekend
FROM days
