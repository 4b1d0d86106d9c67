-- Every cart item of every event, each event once, with its value in dollars (DuckDB).
WITH once AS (
  SELECT DISTINCT ON (event_id) * FROM behavior_log
), items AS (
  SELECT o.event_id, o.time_stamp, o.ip, o.collection, it.product_id, it.price, it.amount, it.currency, it.option AS opts,
         CASE WHEN regexp_full_match(it.price, '[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}') THEN replace(it.price, ',', '')
              ELSE translate(translate(it.price, '''.', ''), ',٫', '..') END AS plain
  FROM once o, unnest(o.cart_products) AS u(it)
), priced AS (
  SELECT *, CASE WHEN regexp_full_match(plain, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(plain AS DECIMAL(18,6)) END AS number
  FROM items
)
SELECT p.*, ROUND(CAST(number * CAST(amount AS DECIMAL(18,0)) AS DECIMAL(23,6))
                  * CASE WHEN coalesce(currency, '') = '' THEN CAST(1 AS DECIMAL(14,11)) ELSE r.exchange_rate_to_usd END, 2) AS item_usd
FROM priced p LEFT JOIN currency_rates r ON p.currency = r.currency_code
