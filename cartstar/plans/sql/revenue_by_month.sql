-- Monthly report (DuckDB): revenue per year and month.
SELECT d.year, d.month, CAST(sum(CAST(f.total_price AS DECIMAL(28,2))) AS DOUBLE) AS total_revenue
FROM fact_sale f LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month
