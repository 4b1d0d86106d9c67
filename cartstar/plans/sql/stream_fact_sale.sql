-- The sales fact over the whole streamed log (DuckDB).
SELECT * FROM fact_sale
