-- Revenue by stage, from ordered items to the reports (DuckDB).
WITH ordered AS (
  SELECT * FROM item_dollars WHERE collection = 'checkout_success'
), merged AS (
  SELECT DISTINCT time_stamp, ip, product_id, price, amount, currency, item_usd FROM ordered WHERE len(opts) > 0
), stages AS (
  SELECT 1 AS place, 'ordered' AS stage, sum(item_usd) AS revenue FROM ordered
  UNION ALL SELECT 2, 'with_options', sum(item_usd) FROM ordered WHERE len(opts) > 0
  UNION ALL SELECT 3, 'merged', sum(item_usd) FROM merged
  UNION ALL SELECT 4, 'fact_sale', sum(CAST(total_price AS DECIMAL(28,2))) FROM fact_sale
  UNION ALL SELECT 5, 'revenue_by_country', sum(CAST(total_revenue AS DECIMAL(28,2))) FROM revenue_by_country
  UNION ALL SELECT 6, 'revenue_by_month', sum(CAST(total_revenue AS DECIMAL(28,2))) FROM revenue_by_month
  UNION ALL SELECT 7, 'revenue_by_quarter', sum(CAST(total_revenue AS DECIMAL(28,2))) FROM revenue_by_quarter
  UNION ALL SELECT 8, 'revenue_by_product', sum(CAST(total_revenue AS DECIMAL(28,2))) FROM revenue_by_product
)
SELECT s.stage, CAST(coalesce(s.revenue, 0) AS DOUBLE) AS revenue,
       CAST(coalesce(s.revenue, 0) - coalesce(b.revenue, 0) AS DOUBLE) * CASE WHEN b.place IS NOT NULL THEN 1 END AS change
FROM stages s LEFT JOIN stages b ON b.place = CASE WHEN s.place <= 4 THEN s.place - 1 ELSE 4 END
