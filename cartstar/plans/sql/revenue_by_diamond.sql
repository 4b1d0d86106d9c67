-- Revenue and lines per raw diamond label through the dimension as built (DuckDB).
SELECT d.diamond_value_label, count(*) AS lines, CAST(sum(CAST(f.total_price AS DECIMAL(28,2))) AS DOUBLE) AS revenue
FROM fact_sale f LEFT JOIN dim_diamond d ON f.diamond_key = d.diamond_key
GROUP BY d.diamond_value_label
