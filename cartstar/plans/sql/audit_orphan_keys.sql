-- Fact key values with no dimension row, with lines and revenue (DuckDB).
SELECT 'date_key' AS key_column, f.date_key AS key_value, count(*) AS lines,
       CAST(sum(CAST(f.total_price AS DECIMAL(28,2))) AS DOUBLE) AS revenue
FROM fact_sale f WHERE f.date_key NOT IN (SELECT date_key FROM dim_date) GROUP BY f.date_key
UNION ALL
SELECT 'location_key', f.location_key, count(*), CAST(sum(CAST(f.total_price AS DECIMAL(28,2))) AS DOUBLE)
FROM fact_sale f WHERE f.location_key NOT IN (SELECT location_key FROM dim_location) GROUP BY f.location_key
UNION ALL
SELECT 'product_key', CAST(f.product_key AS VARCHAR), count(*), CAST(sum(CAST(f.total_price AS DECIMAL(28,2))) AS DOUBLE)
FROM fact_sale f WHERE f.product_key NOT IN (SELECT product_key FROM dim_product) GROUP BY f.product_key
UNION ALL
SELECT 'alloy_key', f.alloy_key, count(*), CAST(sum(CAST(f.total_price AS DECIMAL(28,2))) AS DOUBLE)
FROM fact_sale f WHERE f.alloy_key NOT IN (SELECT alloy_key FROM dim_alloy) GROUP BY f.alloy_key
UNION ALL
SELECT 'diamond_key', f.diamond_key, count(*), CAST(sum(CAST(f.total_price AS DECIMAL(28,2))) AS DOUBLE)
FROM fact_sale f WHERE f.diamond_key NOT IN (SELECT diamond_key FROM dim_diamond) GROUP BY f.diamond_key
