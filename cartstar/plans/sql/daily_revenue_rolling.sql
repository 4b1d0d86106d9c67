-- Daily revenue with a trailing seven-day total (DuckDB).
WITH daily AS (
  SELECT date_key, strptime(date_key, '%Y%m%d')::DATE AS d, count(*) AS lines,
         coalesce(sum(CAST(total_price AS DECIMAL(28,2))), 0) AS revenue
  FROM fact_sale GROUP BY date_key
)
SELECT a.date_key, a.lines, CAST(a.revenue AS DOUBLE) AS revenue,
       CAST((SELECT sum(b.revenue) FROM daily b WHERE b.d BETWEEN a.d - 6 AND a.d) AS DOUBLE) AS revenue_7d
FROM daily a
