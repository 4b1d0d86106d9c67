-- Sale lines far from their product's median dollar unit price (DuckDB).
WITH priced AS (
  SELECT *, total_price / amount AS unit_usd FROM fact_sale WHERE total_price IS NOT NULL AND amount > 0
), medians AS (
  SELECT product_key, median(unit_usd) AS median_usd FROM priced GROUP BY product_key
)
SELECT p.product_key, p.date_key, p.price, p.amount, p.currency, p.unit_usd, m.median_usd
FROM priced p JOIN medians m ON p.product_key = m.product_key
WHERE p.unit_usd > 5 * m.median_usd OR p.unit_usd < m.median_usd / 5
