-- Sessions and their purchase rate by the event type that opened them (DuckDB).
WITH events AS (
  SELECT DISTINCT ON (event_id) event_id, ip, time_stamp, collection FROM behavior_log WHERE ip IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN lag(time_stamp) OVER w IS NULL OR time_stamp - lag(time_stamp) OVER w > 1800 THEN 1 ELSE 0 END AS starts
  FROM events WINDOW w AS (PARTITION BY ip ORDER BY time_stamp, event_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY time_stamp, event_id ROWS UNBOUNDED PRECEDING) AS s,
         row_number() OVER (PARTITION BY ip ORDER BY time_stamp, event_id) AS r
  FROM marked
), sessions AS (
  SELECT ip, s, arg_min(collection, r) AS entry_collection, bool_or(collection = 'checkout_success') AS purchased
  FROM numbered GROUP BY ip, s
)
SELECT entry_collection, count(*) AS sessions, count(*) FILTER (WHERE purchased) AS purchasing_sessions,
       (count(*) FILTER (WHERE purchased)) / count(*) AS conversion
FROM sessions GROUP BY entry_collection
