-- Per month of sale, lines whose currency has no rate and their share (DuckDB).
SELECT substr(f.date_key, 1, 4) || '-' || substr(f.date_key, 5, 2) AS year_month, count(*) AS lines,
       count(*) FILTER (WHERE f.currency IS NOT NULL AND f.currency <> '' AND r.currency_code IS NULL) AS unrated_lines,
       (count(*) FILTER (WHERE f.currency IS NOT NULL AND f.currency <> '' AND r.currency_code IS NULL)) / count(*)
         AS unrated_share
FROM fact_sale f LEFT JOIN currency_rates r ON f.currency = r.currency_code
GROUP BY 1
