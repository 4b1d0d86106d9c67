-- Orders by the latest search, listing or recommendation of the buyer in the week before (DuckDB).
WITH orders AS (
  SELECT event_id, ip, time_stamp, sum(item_usd) AS usd FROM item_dollars
  WHERE collection = 'checkout_success' AND ip IS NOT NULL GROUP BY ALL
), touched AS (
  SELECT o.event_id, o.usd, arg_max(t.collection, (t.time_stamp, t.event_id)) AS touch
  FROM orders o LEFT JOIN behavior_log t ON t.ip = o.ip AND t.time_stamp BETWEEN o.time_stamp - 604800 AND o.time_stamp
       AND t.collection IN ('search', 'view_listing', 'recommendation_click')
  GROUP BY ALL
)
SELECT coalesce(touch, 'none') AS touch, count(*) AS orders, CAST(sum(usd) AS DOUBLE) AS revenue FROM touched GROUP BY 1
