-- Dimension keys held by two or more dimension rows (DuckDB).
SELECT 'dim_date' AS dimension, date_key AS key_value, count(*) AS occurrences FROM dim_date GROUP BY date_key HAVING count(*) >= 2
UNION ALL
SELECT 'dim_location', location_key, count(*) FROM dim_location GROUP BY location_key HAVING count(*) >= 2
UNION ALL
SELECT 'dim_product', CAST(product_key AS VARCHAR), count(*) FROM dim_product GROUP BY product_key HAVING count(*) >= 2
UNION ALL
SELECT 'dim_alloy', alloy_key, count(*) FROM dim_alloy GROUP BY alloy_key HAVING count(*) >= 2
UNION ALL
SELECT 'dim_diamond', diamond_key, count(*) FROM dim_diamond GROUP BY diamond_key HAVING count(*) >= 2
