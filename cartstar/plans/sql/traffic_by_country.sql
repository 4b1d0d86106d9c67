-- Events and visitors per country and event type through the IP lookup (DuckDB).
WITH countries AS (
  SELECT DISTINCT ip, CASE WHEN country_name IS NULL OR country_name = '-' THEN 'Undefined' ELSE country_name END AS c
  FROM ip_locations
)
SELECT coalesce(g.c, 'Undefined') AS country_name, e.collection,
       count(DISTINCT e.event_id) AS events, count(DISTINCT e.ip) AS visitors
FROM behavior_log e LEFT JOIN countries g ON e.ip = g.ip
GROUP BY ALL
