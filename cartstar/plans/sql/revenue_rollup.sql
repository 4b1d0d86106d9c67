-- Revenue by country, year and quarter with subtotals and a grand total (DuckDB).
WITH joined AS (
  SELECT l.country_name, d.year, d.quarter, f.total_price
  FROM fact_sale f LEFT JOIN dim_location l ON f.location_key = l.location_key
  LEFT JOIN dim_date d ON f.date_key = d.date_key
)
SELECT CAST(3 - (grouping(country_name) + grouping(year) + grouping(quarter)) AS INTEGER) AS level,
       country_name, year, quarter, count(*) AS lines, CAST(sum(CAST(total_price AS DECIMAL(28,2))) AS DOUBLE) AS revenue
FROM joined GROUP BY ROLLUP (country_name, year, quarter)
