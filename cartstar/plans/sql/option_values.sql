-- Raw alloy and diamond values from both option lists, with occurrence counts (DuckDB).
WITH vals AS (
  SELECT 'alloy' AS attribute, coalesce(o.value_label, o.alloy) AS raw_value
  FROM behavior_log e, unnest(e.option) AS u(o) WHERE o.option_label = 'alloy' OR o.option_label IS NULL
  UNION ALL
  SELECT 'alloy', o.value_label
  FROM behavior_log e, unnest(e.cart_products) AS u(it), unnest(it.option) AS w(o) WHERE o.option_label = 'alloy'
  UNION ALL
  SELECT 'diamond', coalesce(o.value_label, o.diamond)
  FROM behavior_log e, unnest(e.option) AS u(o) WHERE o.option_label = 'diamond' OR o.option_label IS NULL
  UNION ALL
  SELECT 'diamond', o.value_label
  FROM behavior_log e, unnest(e.cart_products) AS u(it), unnest(it.option) AS w(o) WHERE o.option_label = 'diamond'
)
SELECT attribute, raw_value, count(*) AS occurrences FROM vals GROUP BY attribute, raw_value
