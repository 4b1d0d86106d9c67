-- Sale lines and revenue per US-dollar line-total band (DuckDB).
SELECT CASE WHEN total_price IS NULL THEN 'unknown'
            WHEN total_price < 100 THEN 'under_100'
            WHEN total_price < 500 THEN '100_500'
            WHEN total_price < 1000 THEN '500_1000'
            WHEN total_price < 5000 THEN '1000_5000'
            ELSE '5000_plus' END AS band,
       count(*) AS lines, CAST(sum(CAST(total_price AS DECIMAL(28,2))) AS DOUBLE) AS revenue
FROM fact_sale GROUP BY ALL
