-- Each event once (DuckDB).
SELECT DISTINCT ON (event_id) event_id, time_stamp, ip, collection, product_id, currency, option, cart_products
FROM behavior_log
