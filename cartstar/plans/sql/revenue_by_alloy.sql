-- Revenue, lines and units per normalized alloy name (DuckDB).
SELECT a.alloy_name, count(*) AS lines, CAST(sum(f.amount) AS BIGINT) AS units,
       CAST(sum(CAST(f.total_price AS DECIMAL(28,2))) AS DOUBLE) AS revenue
FROM fact_sale f LEFT JOIN dim_alloy a ON f.alloy_key = a.alloy_key
GROUP BY a.alloy_name
