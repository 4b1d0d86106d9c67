-- Monthly share of cart additions without a checkout from the same address within a day (DuckDB).
WITH adds AS (
  SELECT DISTINCT ON (event_id) event_id, ip, time_stamp FROM behavior_log
  WHERE collection = 'add_to_cart' AND ip IS NOT NULL
), marked AS (
  SELECT a.*, EXISTS (SELECT 1 FROM behavior_log c WHERE c.collection = 'checkout_success' AND c.ip = a.ip
                      AND c.time_stamp BETWEEN a.time_stamp AND a.time_stamp + 86400) AS converted
  FROM adds a
)
SELECT strftime(CAST(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS DATE), '%Y-%m') AS year_month,
       count(*) AS additions, count(*) FILTER (WHERE converted) AS converted,
       1 - (count(*) FILTER (WHERE converted)) / count(*) AS abandonment_rate
FROM marked GROUP BY ALL
