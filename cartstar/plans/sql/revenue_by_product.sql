-- Product report (DuckDB): revenue per product name.
SELECT p.product_name, CAST(sum(CAST(f.total_price AS DECIMAL(28,2))) AS DOUBLE) AS total_revenue
FROM fact_sale f LEFT JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.product_name
