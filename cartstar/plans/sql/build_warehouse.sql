-- Row counts of every stored table of the transform and report layers (DuckDB).
SELECT 'fact_sale' AS table_name, 'transform' AS layer, count(*) AS row_count FROM fact_sale
UNION ALL SELECT 'fact_behavior', 'transform', count(*) FROM fact_behavior
UNION ALL SELECT 'dim_date', 'transform', count(*) FROM dim_date
UNION ALL SELECT 'dim_location', 'transform', count(*) FROM dim_location
UNION ALL SELECT 'dim_product', 'transform', count(*) FROM dim_product
UNION ALL SELECT 'dim_alloy', 'transform', count(*) FROM dim_alloy
UNION ALL SELECT 'dim_diamond', 'transform', count(*) FROM dim_diamond
UNION ALL SELECT 'revenue_by_country', 'report', count(*) FROM revenue_by_country
UNION ALL SELECT 'revenue_by_month', 'report', count(*) FROM revenue_by_month
UNION ALL SELECT 'revenue_by_quarter', 'report', count(*) FROM revenue_by_quarter
UNION ALL SELECT 'revenue_by_product', 'report', count(*) FROM revenue_by_product
