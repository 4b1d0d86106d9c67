-- Daily distinct visitors who viewed, carted, began and completed checkout (DuckDB).
SELECT CAST(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS DATE) AS event_date,
       count(DISTINCT CASE WHEN collection = 'view_product' THEN ip END) AS viewed,
       count(DISTINCT CASE WHEN collection = 'add_to_cart' THEN ip END) AS carted,
       count(DISTINCT CASE WHEN collection = 'begin_checkout' THEN ip END) AS began,
       count(DISTINCT CASE WHEN collection = 'checkout_success' THEN ip END) AS bought
FROM behavior_log WHERE ip IS NOT NULL GROUP BY ALL
