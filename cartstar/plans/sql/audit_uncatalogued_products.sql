-- Product ids seen in events or carts with no catalogue row (DuckDB).
WITH rows AS (
  SELECT row_number() OVER () AS r, collection, product_id, cart_products FROM behavior_log
), ids AS (
  SELECT r, product_id AS pid FROM rows WHERE product_id IS NOT NULL
  UNION
  SELECT r, it.product_id FROM rows, unnest(rows.cart_products) AS u(it) WHERE it.product_id IS NOT NULL
), row_counts AS (
  SELECT pid, count(*) AS event_rows FROM ids GROUP BY pid
), checkout_counts AS (
  SELECT it.product_id AS pid, count(*) AS checkout_items
  FROM behavior_log e, unnest(e.cart_products) AS u(it)
  WHERE e.collection = 'checkout_success' AND it.product_id IS NOT NULL
  GROUP BY it.product_id
)
SELECT rc.pid AS product_id, rc.event_rows, coalesce(cc.checkout_items, 0) AS checkout_items
FROM row_counts rc LEFT JOIN checkout_counts cc ON rc.pid = cc.pid
WHERE rc.pid NOT IN (SELECT product_id FROM product_catalog)
