-- Checkout price texts whose rule reading is NULL or differs from a plain reading (DuckDB).
WITH texts AS (
  SELECT it.price AS price_text, count(*) AS items
  FROM behavior_log e, unnest(e.cart_products) AS u(it)
  WHERE e.collection = 'checkout_success' AND it.price IS NOT NULL
  GROUP BY it.price
), cleaned AS (
  SELECT *,
         CASE WHEN regexp_full_match(price_text, '[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}') THEN replace(price_text, ',', '')
              ELSE translate(translate(price_text, '''.', ''), ',٫', '..') END AS c,
         regexp_matches(price_text, '[.,٫][0-9]{1,2}$') AS has_tail,
         regexp_replace(regexp_replace(price_text, '[.,٫][0-9]{1,2}$', ''), '[^0-9]', '', 'g') AS head_digits,
         regexp_extract(price_text, '[.,٫]([0-9]{1,2})$', 1) AS fraction,
         regexp_replace(price_text, '[^0-9]', '', 'g') AS digits
  FROM texts
), read AS (
  SELECT price_text, items,
         CASE WHEN regexp_full_match(c, '[0-9]+(\.[0-9]+)?') THEN CAST(CAST(c AS DECIMAL(18,6)) AS DOUBLE) END AS rule_price,
         CASE WHEN has_tail THEN CAST((CASE WHEN head_digits = '' THEN '0' ELSE head_digits END) || '.' || fraction AS DOUBLE)
              WHEN digits <> '' THEN CAST(digits AS DOUBLE) END AS plain_price
  FROM cleaned
)
SELECT price_text, rule_price, plain_price, items FROM read
WHERE rule_price IS NULL OR rule_price IS DISTINCT FROM plain_price
