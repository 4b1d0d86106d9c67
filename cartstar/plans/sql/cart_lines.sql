-- One row per cart item of every event (DuckDB).
SELECT e.event_id, e.time_stamp, e.ip, e.collection, CAST(u.pos AS INTEGER) AS item_position,
       u.it.product_id, u.it.price, u.it.amount, u.it.currency,
       CAST(len(u.it.option) AS INTEGER) AS option_count
FROM behavior_log e,
     (SELECT unnest(e.cart_products) AS it, generate_subscripts(e.cart_products, 1) AS pos) AS u
