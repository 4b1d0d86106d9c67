-- Currency texts on sale lines matching no rate code exactly (DuckDB).
SELECT f.currency, count(*) AS lines,
       CAST(sum(CAST(CAST(f.price AS DECIMAL(18,6)) * CAST(f.amount AS DECIMAL(18,0)) AS DECIMAL(23,6))) AS DOUBLE) AS local_amount
FROM fact_sale f
WHERE f.currency IS NOT NULL AND f.currency <> ''
  AND NOT EXISTS (SELECT 1 FROM currency_rates r WHERE r.currency_code = f.currency)
GROUP BY f.currency
