-- Events received more than once, with copy counts and whether copies agree (DuckDB).
SELECT event_id, min(collection) AS collection, min(time_stamp) AS time_stamp, count(*) AS copies,
       count(DISTINCT (time_stamp, ip, collection, product_id, currency, option, cart_products)) = 1 AS all_identical
FROM behavior_log GROUP BY event_id HAVING count(*) >= 2
