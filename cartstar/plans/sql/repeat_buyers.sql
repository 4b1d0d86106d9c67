-- Orders and first and last order time per buying address (DuckDB).
WITH orders AS (
  SELECT DISTINCT ON (event_id) event_id, ip, time_stamp FROM behavior_log
  WHERE collection = 'checkout_success' AND ip IS NOT NULL AND len(cart_products) > 0
)
SELECT ip, count(*) AS orders, to_timestamp(min(time_stamp)) AS first_order, to_timestamp(max(time_stamp)) AS last_order,
       count(*) >= 2 AS is_repeat
FROM orders GROUP BY ip
