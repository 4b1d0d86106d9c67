-- The exchange-rate lookup, unchanged (DuckDB).
SELECT currency_code, currency_name_of_country, CAST(exchange_rate_to_usd AS DECIMAL(14,11)) AS exchange_rate_to_usd
FROM currency_rates
