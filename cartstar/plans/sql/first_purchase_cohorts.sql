-- Buyers per first-order month and months since (DuckDB).
WITH orders AS (
  SELECT DISTINCT ON (event_id) event_id, ip, time_stamp FROM behavior_log
  WHERE collection = 'checkout_success' AND ip IS NOT NULL AND len(cart_products) > 0
), months AS (
  SELECT DISTINCT ip,
         year(CAST(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS DATE)) * 12
         + month(CAST(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS DATE)) - 1 AS m
  FROM orders
), firsts AS (
  SELECT ip, min(m) AS first_m FROM months GROUP BY ip
)
SELECT printf('%04d-%02d', CAST(floor(f.first_m / 12) AS INTEGER), CAST(f.first_m % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(m.m - f.first_m AS INTEGER) AS month_offset, count(*) AS buyers
FROM months m JOIN firsts f ON m.ip = f.ip
GROUP BY ALL
