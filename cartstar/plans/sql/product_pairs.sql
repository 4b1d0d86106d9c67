-- Pairs of different products bought together in at least two orders (DuckDB).
WITH orders AS (
  SELECT DISTINCT ON (event_id) event_id, cart_products FROM behavior_log WHERE collection = 'checkout_success'
), items AS (
  SELECT DISTINCT o.event_id, it.product_id FROM orders o, unnest(o.cart_products) AS u(it)
  WHERE it.product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM items a JOIN items b ON a.event_id = b.event_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 2
