-- Distinct raw alloy texts and their display names (DuckDB).
WITH raw AS (
  SELECT o.value_label AS v FROM behavior_log e, unnest(e.option) AS u(o) WHERE o.option_label = 'alloy'
  UNION
  SELECT o.alloy FROM behavior_log e, unnest(e.option) AS u(o)
  UNION
  SELECT o.value_label FROM behavior_log e, unnest(e.cart_products) AS u(it), unnest(it.option) AS w(o)
  WHERE o.option_label = 'alloy'
)
SELECT v AS raw_value,
       CASE WHEN v = '' THEN NULL
            WHEN regexp_matches(v, '[0-9]')
            THEN translate(substr(v, 1, greatest(1, length(regexp_extract(v, '^([^0-9]*)', 1)) - 1)), '_-', '  ')
                 || ' ' || regexp_extract(v, '[0-9]+', 0)
            ELSE translate(v, '_-', '  ') END AS alloy_name
FROM raw WHERE v IS NOT NULL
