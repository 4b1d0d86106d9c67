-- One row per option of each cart item (DuckDB).
WITH items AS (
  SELECT e.event_id, e.time_stamp, e.ip, e.collection, CAST(u.pos AS INTEGER) AS item_position, u.it
  FROM behavior_log e,
       (SELECT unnest(e.cart_products) AS it, generate_subscripts(e.cart_products, 1) AS pos) AS u
)
SELECT i.event_id, i.time_stamp, i.ip, i.collection, i.item_position,
       i.it.product_id, i.it.price, i.it.amount, i.it.currency,
       CAST(v.pos AS INTEGER) AS option_position, v.o.option_label, v.o.value_label
FROM items i,
     (SELECT unnest(i.it.option) AS o, generate_subscripts(i.it.option, 1) AS pos) AS v
