-- Sales fact (DuckDB): one row per checkout sale line and IP-lookup match.
SELECT date_key, location_key, product_key, alloy_key, diamond_key, price, amount, currency, total_price
FROM sale_lines
