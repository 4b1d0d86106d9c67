-- Monthly revenue on unpadded date keys (DuckDB), reproducing key collisions.
WITH f AS (
  SELECT CAST(year(strptime(date_key, '%Y%m%d')) AS VARCHAR) || CAST(month(strptime(date_key, '%Y%m%d')) AS VARCHAR)
         || CAST(day(strptime(date_key, '%Y%m%d')) AS VARCHAR) AS legacy_key, total_price
  FROM fact_sale
), d AS (
  SELECT CAST(year(full_date) AS VARCHAR) || CAST(month(full_date) AS VARCHAR) || CAST(day(full_date) AS VARCHAR)
         AS legacy_key, year, month
  FROM dim_date
)
SELECT d.year, d.month, CAST(sum(CAST(f.total_price AS DECIMAL(28,2))) AS DOUBLE) AS total_revenue
FROM f LEFT JOIN d ON f.legacy_key = d.legacy_key
GROUP BY d.year, d.month
