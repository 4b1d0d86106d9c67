-- Revenue and sale lines per visitor address, from the sale lines (DuckDB).
SELECT ip, count(*) AS lines, CAST(sum(CAST(total_price AS DECIMAL(28,2))) AS DOUBLE) AS revenue
FROM sale_lines GROUP BY ip
