-- Rows stored per staged source (DuckDB).
SELECT 'behavior_log' AS table_name, count(*) AS row_count FROM behavior_log
UNION ALL SELECT 'ip_locations', count(*) FROM ip_locations
UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'currency_rates', count(*) FROM currency_rates
