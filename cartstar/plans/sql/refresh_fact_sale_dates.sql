-- Sales-fact lines of the default refresh range, 2019-11-01 to 2019-12-31 (DuckDB).
SELECT * FROM fact_sale WHERE date_key BETWEEN '20191101' AND '20191231'
