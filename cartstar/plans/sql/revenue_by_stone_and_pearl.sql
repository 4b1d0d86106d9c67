-- Revenue and sale lines per stone and pearl colour bought (DuckDB).
WITH lines AS (
WITH items AS (
  SELECT e.time_stamp, e.ip, it.product_id, it.price, it.amount, it.currency, it.option AS opts
  FROM behavior_log e, unnest(e.cart_products) AS u(it)
  WHERE e.collection = 'checkout_success'
), opt_rows AS (
  SELECT i.*, o.option_label, o.value_label
  FROM items i, unnest(i.opts) AS v(o)
), grouped AS (
  SELECT time_stamp, ip, product_id, price, amount, currency,
         max(CASE WHEN option_label = 'alloy' THEN value_label END) AS alloy_value,
         max(CASE WHEN option_label = 'diamond' THEN value_label END) AS diamond_value,
         max(CASE WHEN option_label LIKE 'stone%' THEN value_label END) AS stone,
         max(CASE WHEN option_label = 'pear' THEN value_label END) AS pearl
  FROM opt_rows GROUP BY time_stamp, ip, product_id, price, amount, currency
), stepped AS (
  SELECT *,
         CASE WHEN regexp_full_match(price, '[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}') THEN replace(price, ',', '')
              ELSE translate(translate(price, '''.', ''), ',٫', '..') END AS price_clean,
         CASE WHEN alloy_value IS NULL OR alloy_value = '' THEN NULL
              WHEN regexp_matches(alloy_value, '[0-9]')
              THEN translate(substr(alloy_value, 1,
                     greatest(1, length(regexp_extract(alloy_value, '^([^0-9]*)', 1)) - 1)), '_-', '  ')
                   || ' ' || regexp_extract(alloy_value, '[0-9]+', 0)
              ELSE translate(alloy_value, '_-', '  ') END AS alloy_norm
  FROM grouped
), cleaned AS (
  SELECT time_stamp, coalesce(ip, 'Undefined') AS ip,
         strftime(CAST(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS DATE), '%Y%m%d') AS date_key,
         coalesce(product_id, 0) AS product_key, price AS price_text,
         CASE WHEN regexp_full_match(price_clean, '[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(price_clean AS DECIMAL(18,6)) END AS price_exact,
         amount, currency,
         coalesce(alloy_norm, 'Undefined') AS alloy,
         coalesce(diamond_value, 'Undefined') AS diamond, stone, pearl
  FROM stepped
), joined AS (
  SELECT c.*, g.country_code, g.country_name, g.region_name, g.city_name, g.postal_code,
         CASE WHEN c.currency IS NULL OR c.currency = '' THEN CAST(1 AS DECIMAL(14,11))
              ELSE r.exchange_rate_to_usd END AS rate
  FROM cleaned c
  LEFT JOIN currency_rates r ON c.currency = r.currency_code
  LEFT JOIN ip_locations g ON c.ip = g.ip
)
SELECT time_stamp, ip, price_text, date_key,
       md5(concat_ws('-',
         CASE WHEN country_code IS NULL OR country_code = '-' THEN 'Undefined' ELSE country_code END,
         CASE WHEN country_name IS NULL OR country_name = '-' THEN 'Undefined' ELSE country_name END,
         CASE WHEN region_name IS NULL OR region_name = '-' THEN 'Undefined' ELSE region_name END,
         CASE WHEN city_name IS NULL OR city_name = '-' THEN 'Undefined' ELSE city_name END,
         CASE WHEN postal_code IS NULL OR postal_code = '-' THEN 'Undefined' ELSE postal_code END)) AS location_key,
       product_key, md5(alloy) AS alloy_key, md5(diamond) AS diamond_key,
       CAST(price_exact AS DOUBLE) AS price, amount, currency,
       CAST(ROUND(CAST(price_exact * CAST(amount AS DECIMAL(18,0)) AS DECIMAL(23,6)) * rate, 2) AS DOUBLE) AS total_price,
       alloy, diamond, stone, pearl
FROM joined
)
SELECT coalesce(stone, 'Undefined') AS stone, coalesce(pearl, 'Undefined') AS pearl, count(*) AS lines,
       CAST(sum(CAST(total_price AS DECIMAL(28,2))) AS DOUBLE) AS revenue
FROM lines GROUP BY 1, 2
