-- Alloy dimension (DuckDB): distinct normalized alloy names with a hash key.
WITH vals AS (
  SELECT coalesce(o.value_label, o.alloy) AS v
  FROM behavior_log e, unnest(e.option) AS u(o)
  WHERE o.option_label = 'alloy' OR o.option_label IS NULL
  UNION
  SELECT o.value_label AS v
  FROM behavior_log e, unnest(e.cart_products) AS u(it), unnest(it.option) AS w(o)
  WHERE o.option_label = 'alloy'
), names AS (
  SELECT DISTINCT coalesce(
    CASE WHEN v IS NULL OR v = '' THEN NULL
         WHEN regexp_matches(v, '[0-9]')
         THEN translate(substr(v, 1, greatest(1, length(regexp_extract(v, '^([^0-9]*)', 1)) - 1)), '_-', '  ')
              || ' ' || regexp_extract(v, '[0-9]+', 0)
         ELSE translate(v, '_-', '  ') END, 'Undefined') AS alloy_name
  FROM vals
)
SELECT md5(alloy_name) AS alloy_key, alloy_name FROM names
