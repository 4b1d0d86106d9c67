-- Sessions and purchases by the category of the first event's product (DuckDB).
WITH once AS (
  SELECT DISTINCT event_id, time_stamp, ip, collection, product_id FROM behavior_log WHERE ip IS NOT NULL
), gaps AS (
  SELECT *, coalesce(time_stamp - lag(time_stamp) OVER by_time > 1800, true) AS opens FROM once
  WINDOW by_time AS (PARTITION BY ip ORDER BY time_stamp, event_id)
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY ip ORDER BY time_stamp, event_id) AS visit FROM gaps
), visits AS (
  SELECT first(product_id ORDER BY time_stamp, event_id) AS product_id, bool_or(collection = 'checkout_success') AS bought
  FROM numbered GROUP BY ip, visit
)
SELECT coalesce(c.category, 'Undefined') AS category, count(*) AS sessions, count(*) FILTER (bought) AS purchases,
       count(*) FILTER (bought) / count(*) AS conversion
FROM visits v LEFT JOIN product_categories c ON v.product_id = c.product_id GROUP BY 1
