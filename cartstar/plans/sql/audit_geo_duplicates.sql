-- IP addresses listed more than once, with their number of distinct places (DuckDB).
SELECT ip, count(*) AS listings,
       count(DISTINCT (country_code, country_name, region_name, city_name, postal_code)) AS places,
       count(DISTINCT (country_code, country_name, region_name, city_name, postal_code)) > 1 AS conflicting
FROM ip_locations GROUP BY ip HAVING count(*) >= 2
