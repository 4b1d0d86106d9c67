-- Country report (DuckDB): lines with a known country and revenue per country name.
SELECT l.country_name, count(l.country_name) AS num_product,
       CAST(round(sum(CAST(f.total_price AS DECIMAL(28,2))), 2) AS DOUBLE) AS total_revenue
FROM fact_sale f LEFT JOIN dim_location l ON f.location_key = l.location_key
GROUP BY l.country_name
