-- Per country, the five best-selling products and their revenue share (DuckDB).
WITH pairs AS (
  SELECT l.country_name, f.product_key, sum(CAST(f.total_price AS DECIMAL(28,2))) AS revenue
  FROM fact_sale f LEFT JOIN dim_location l ON f.location_key = l.location_key
  GROUP BY l.country_name, f.product_key
  HAVING sum(CAST(f.total_price AS DECIMAL(28,2))) IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY revenue DESC, product_key ASC) AS rank,
         sum(revenue) OVER (PARTITION BY country_name) AS total
  FROM pairs
)
SELECT country_name, CAST(rank AS INTEGER) AS rank, product_key, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM ranked WHERE rank <= 5
