-- Each event once, with country and city from every matching lookup row (DuckDB).
WITH events AS (
  SELECT DISTINCT ON (event_id) event_id, time_stamp, ip, collection FROM behavior_log
)
SELECT e.event_id, e.time_stamp, e.ip, e.collection,
       CASE WHEN g.country_code IS NULL OR g.country_code = '-' THEN 'Undefined' ELSE g.country_code END AS country_code,
       CASE WHEN g.country_name IS NULL OR g.country_name = '-' THEN 'Undefined' ELSE g.country_name END AS country_name,
       CASE WHEN g.city_name IS NULL OR g.city_name = '-' THEN 'Undefined' ELSE g.city_name END AS city_name
FROM events e LEFT JOIN ip_locations g ON e.ip = g.ip
