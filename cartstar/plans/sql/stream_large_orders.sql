-- Completed checkouts worth 5,000 dollars or more (DuckDB).
WITH orders AS (
  SELECT DISTINCT ON (event_id) event_id, time_stamp, ip, cart_products FROM behavior_log
  WHERE collection = 'checkout_success'
), items AS (
  SELECT o.event_id, o.time_stamp, o.ip, it.price, it.amount, it.currency,
         CASE WHEN regexp_full_match(it.price, '[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}') THEN replace(it.price, ',', '')
              ELSE translate(translate(it.price, '''.', ''), ',٫', '..') END AS c
  FROM orders o, unnest(o.cart_products) AS u(it)
), valued AS (
  SELECT i.event_id, i.time_stamp, i.ip,
         ROUND(CAST(CASE WHEN regexp_full_match(i.c, '[0-9]+(\.[0-9]+)?') THEN CAST(i.c AS DECIMAL(18,6)) END
                    * CAST(i.amount AS DECIMAL(18,0)) AS DECIMAL(23,6))
               * CASE WHEN i.currency IS NULL OR i.currency = '' THEN CAST(1 AS DECIMAL(14,11))
                      ELSE r.exchange_rate_to_usd END, 2) AS item_usd
  FROM items i LEFT JOIN currency_rates r ON i.currency = r.currency_code
)
SELECT event_id, time_stamp, ip, CAST(count(*) AS INTEGER) AS items, CAST(count(item_usd) AS INTEGER) AS priced_items,
       CAST(sum(item_usd) AS DOUBLE) AS order_usd
FROM valued GROUP BY event_id, time_stamp, ip HAVING sum(item_usd) >= 5000
