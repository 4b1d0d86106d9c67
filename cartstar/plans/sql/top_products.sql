-- The twenty products with the highest dollar revenue (DuckDB).
WITH per_product AS (
  SELECT product_key, sum(CAST(total_price AS DECIMAL(28,2))) AS revenue, count(*) AS lines
  FROM fact_sale GROUP BY product_key HAVING sum(CAST(total_price AS DECIMAL(28,2))) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_key ASC) AS INTEGER) AS rank,
       product_key, CAST(revenue AS DOUBLE) AS revenue, lines
FROM per_product ORDER BY revenue DESC, product_key ASC LIMIT 20
