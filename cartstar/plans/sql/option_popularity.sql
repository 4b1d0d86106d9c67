-- Items and products per option label and value on purchased items (DuckDB).
WITH orders AS (
  SELECT DISTINCT ON (event_id) event_id, cart_products FROM behavior_log WHERE collection = 'checkout_success'
), items AS (
  SELECT o.event_id, u.pos, u.it FROM orders o,
       (SELECT unnest(o.cart_products) AS it, generate_subscripts(o.cart_products, 1) AS pos) AS u
), pairs AS (
  SELECT DISTINCT i.event_id, i.pos, i.it.product_id AS product_id, p.o.option_label, p.o.value_label
  FROM items i, (SELECT unnest(i.it.option) AS o) AS p
)
SELECT option_label, value_label, count(*) AS items, count(DISTINCT product_id) AS products
FROM pairs GROUP BY option_label, value_label
