-- Browsing sessions of thirty-minute inactivity gaps per address, batch form (DuckDB).
WITH events AS (
  SELECT DISTINCT ON (event_id) event_id, ip, time_stamp, collection, product_id FROM behavior_log WHERE ip IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN lag(time_stamp) OVER w IS NULL OR time_stamp - lag(time_stamp) OVER w > 1800 THEN 1 ELSE 0 END AS starts
  FROM events WINDOW w AS (PARTITION BY ip ORDER BY time_stamp, event_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY time_stamp, event_id ROWS UNBOUNDED PRECEDING) AS s
  FROM marked
)
SELECT ip, to_timestamp(min(time_stamp)) AS session_start, to_timestamp(max(time_stamp)) AS session_end,
       count(*) AS events,
       count(DISTINCT CASE WHEN collection = 'view_product' THEN product_id END) AS products_viewed,
       bool_or(collection = 'checkout_success') AS purchased
FROM numbered GROUP BY ip, s
