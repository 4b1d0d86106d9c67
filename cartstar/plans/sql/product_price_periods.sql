-- Periods of constant price per product and currency (DuckDB).
WITH seen AS (
  SELECT product_id, currency, time_stamp, CAST(min(number) AS DOUBLE) AS price FROM item_dollars
  WHERE product_id IS NOT NULL AND number IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id, currency ORDER BY time_stamp) AS changed FROM seen
), numbered AS (
  SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY product_id, currency ORDER BY time_stamp) AS period FROM marked
)
SELECT product_id, currency, any_value(price) AS price, to_timestamp(min(time_stamp)) AS valid_from, to_timestamp(max(time_stamp)) AS valid_to
FROM numbered GROUP BY product_id, currency, period
