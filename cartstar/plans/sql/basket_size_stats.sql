-- Monthly orders, items and units per completed checkout (DuckDB).
WITH orders AS (
  SELECT DISTINCT ON (event_id) event_id, time_stamp, cart_products
  FROM behavior_log WHERE collection = 'checkout_success' AND len(cart_products) > 0
), per_order AS (
  SELECT strftime(CAST(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS DATE), '%Y-%m') AS year_month,
         len(cart_products) AS items,
         (SELECT sum(it.amount) FROM unnest(cart_products) AS u(it)) AS units
  FROM orders
)
SELECT year_month, count(*) AS orders, CAST(sum(items) AS BIGINT) AS items, sum(items) / count(*) AS avg_items,
       CAST(max(items) AS INTEGER) AS max_items, CAST(sum(units) AS BIGINT) AS units
FROM per_order GROUP BY year_month
