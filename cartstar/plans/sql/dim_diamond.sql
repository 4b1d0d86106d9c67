-- Diamond dimension (DuckDB): raw diamond labels; NULL becomes 'Undefined' after the union.
WITH vals AS (
  SELECT coalesce(o.value_label, o.diamond) AS v
  FROM behavior_log e, unnest(e.option) AS u(o)
  WHERE o.option_label = 'diamond' OR o.option_label IS NULL
  UNION
  SELECT coalesce(o.value_label, 'unknown') AS v
  FROM behavior_log e, unnest(e.cart_products) AS u(it), unnest(it.option) AS w(o)
  WHERE o.option_label = 'diamond'
)
SELECT md5(coalesce(v, 'Undefined')) AS diamond_key, coalesce(v, 'Undefined') AS diamond_value_label
FROM vals
