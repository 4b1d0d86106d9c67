-- Views, cart additions, purchases and conversion per product (DuckDB).
WITH touches AS (
  SELECT DISTINCT event_id, collection, product_id FROM behavior_log
  WHERE collection IN ('view_product', 'add_to_cart') AND product_id IS NOT NULL
  UNION
  SELECT DISTINCT e.event_id, e.collection, it.product_id FROM behavior_log e, unnest(e.cart_products) AS u(it)
  WHERE e.collection = 'checkout_success' AND it.product_id IS NOT NULL
), counted AS (
  SELECT product_id,
         count(*) FILTER (WHERE collection = 'view_product') AS views,
         count(*) FILTER (WHERE collection = 'add_to_cart') AS carts,
         count(*) FILTER (WHERE collection = 'checkout_success') AS purchases
  FROM touches GROUP BY product_id
)
SELECT product_id, views, carts, purchases, CASE WHEN views > 0 THEN purchases / views END AS conversion
FROM counted
