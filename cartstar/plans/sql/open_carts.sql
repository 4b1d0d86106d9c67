-- Latest carts without a checkout since (DuckDB).
WITH latest AS (
  SELECT ip, arg_max(event_id, (time_stamp, event_id)) AS event_id, max(time_stamp) AS time_stamp
  FROM behavior_log WHERE ip IS NOT NULL AND len(cart_products) > 0 GROUP BY ip
)
SELECT l.ip, to_timestamp(l.time_stamp) AS cart_time, CAST(count(*) AS INTEGER) AS items, CAST(sum(d.item_usd) AS DOUBLE) AS cart_usd
FROM latest l JOIN item_dollars d ON d.event_id = l.event_id
WHERE NOT EXISTS (FROM behavior_log b WHERE b.ip = l.ip AND b.collection = 'checkout_success' AND b.time_stamp >= l.time_stamp)
GROUP BY l.ip, l.time_stamp
