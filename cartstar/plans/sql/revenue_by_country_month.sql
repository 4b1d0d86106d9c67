-- Monthly revenue and lines per country (DuckDB).
SELECT l.country_name, d.year, d.month, count(*) AS lines, CAST(sum(CAST(f.total_price AS DECIMAL(28,2))) AS DOUBLE) AS revenue
FROM fact_sale f LEFT JOIN dim_location l ON f.location_key = l.location_key
LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY l.country_name, d.year, d.month
