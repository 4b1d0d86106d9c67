-- Distinct cart price texts and their values under the mixed-locale rule (DuckDB).
WITH texts AS (
  SELECT DISTINCT it.price AS price_text
  FROM behavior_log e, unnest(e.cart_products) AS u(it)
  WHERE it.price IS NOT NULL
), cleaned AS (
  SELECT price_text,
         CASE WHEN regexp_full_match(price_text, '[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}') THEN replace(price_text, ',', '')
              ELSE translate(translate(price_text, '''.', ''), ',٫', '..') END AS c
  FROM texts
)
SELECT price_text,
       CASE WHEN regexp_full_match(c, '[0-9]+(\.[0-9]+)?') THEN CAST(CAST(c AS DECIMAL(18,6)) AS DOUBLE) END AS price,
       regexp_full_match(c, '[0-9]+(\.[0-9]+)?') AS parse_ok
FROM cleaned
