-- Observed dates whose unpadded year-month-day key collides with another (DuckDB).
WITH days AS (
  SELECT DISTINCT CAST(DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS DATE) AS d FROM behavior_log
), keyed AS (
  SELECT CAST(year(d) AS VARCHAR) || CAST(month(d) AS VARCHAR) || CAST(day(d) AS VARCHAR) AS unpadded_key,
         strftime(d, '%Y%m%d') AS date_key
  FROM days
)
SELECT unpadded_key, date_key FROM keyed
WHERE unpadded_key IN (SELECT unpadded_key FROM keyed GROUP BY unpadded_key HAVING count(*) > 1)
