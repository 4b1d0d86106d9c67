-- Lines and revenue per country and currency (DuckDB).
SELECT l.country_name, f.currency, count(*) AS lines, CAST(sum(CAST(f.total_price AS DECIMAL(28,2))) AS DOUBLE) AS revenue
FROM fact_sale f LEFT JOIN dim_location l ON f.location_key = l.location_key
GROUP BY l.country_name, f.currency
