-- Raw alloy and diamond values per checkout sale line (DuckDB).
SELECT e.time_stamp, e.ip, it.product_id, it.price, it.amount, it.currency,
       max(CASE WHEN o.option_label = 'alloy' THEN o.value_label END) AS alloy_value,
       max(CASE WHEN o.option_label = 'diamond' THEN o.value_label END) AS diamond_value
FROM behavior_log e, unnest(e.cart_products) AS u(it), unnest(it.option) AS w(o)
WHERE e.collection = 'checkout_success'
GROUP BY e.time_stamp, e.ip, it.product_id, it.price, it.amount, it.currency
