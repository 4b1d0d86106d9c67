-- Product dimension (DuckDB): every product id seen, named from each catalogue row.
WITH ids AS (
  SELECT product_id FROM behavior_log WHERE product_id IS NOT NULL
  UNION
  SELECT it.product_id FROM behavior_log e, unnest(e.cart_products) AS u(it) WHERE it.product_id IS NOT NULL
)
SELECT i.product_id AS product_key, coalesce(c.product_name, 'Undefined') AS product_name
FROM ids i LEFT JOIN product_catalog c ON i.product_id = c.product_id
