-- Checkout items lost or left without a dollar total, per reason (DuckDB).
WITH checkouts AS (
  SELECT * FROM behavior_log WHERE collection = 'checkout_success'
), items AS (
  SELECT it.* FROM checkouts e, unnest(e.cart_products) AS u(it)
), flags AS (
  SELECT
    CASE WHEN len(option) > 0 THEN 0 ELSE 1 END AS no_options,
    CASE WHEN price IS NULL THEN 1
         WHEN regexp_full_match(
                CASE WHEN regexp_full_match(price, '[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}') THEN replace(price, ',', '')
                     ELSE translate(translate(price, '''.', ''), ',٫', '..') END, '[0-9]+(\.[0-9]+)?') THEN 0
         ELSE 1 END AS price_unparsed,
    CASE WHEN currency IS NOT NULL AND currency <> ''
              AND NOT EXISTS (SELECT 1 FROM currency_rates r WHERE r.currency_code = items.currency) THEN 1 ELSE 0 END
      AS unknown_currency,
    CASE WHEN amount IS NULL THEN 1 ELSE 0 END AS null_amount
  FROM items
)
SELECT 'empty_cart' AS reason, (SELECT count(*) FROM checkouts WHERE coalesce(len(cart_products), 0) = 0) AS count
UNION ALL SELECT 'no_options', coalesce(sum(no_options), 0) FROM flags
UNION ALL SELECT 'price_unparsed', coalesce(sum(price_unparsed), 0) FROM flags
UNION ALL SELECT 'unknown_currency', coalesce(sum(unknown_currency), 0) FROM flags
UNION ALL SELECT 'null_amount', coalesce(sum(null_amount), 0) FROM flags
