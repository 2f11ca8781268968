-- PM2.5 by country and month with totals; a reading's country is that of the nearest place of its city's name.
WITH r AS (
  SELECT city_name, latitude, longitude, struct_extract("current", 'pm2_5') AS value,
         ISO_UTC[struct_extract("current", 'time')] AS t
  FROM (SELECT DISTINCT * FROM air_raw) r
), u AS (
  SELECT *, CAST(date_trunc('month', t) AS DATE) AS m FROM r
  WHERE t IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND longitude IS NOT NULL AND NOT isnan(longitude)
), nearest AS (
  SELECT p.city_name, p.latitude, p.longitude, arg_min(l.country, (
    2 * asin(sqrt(pow(sin(radians(latitude - lat) / 2), 2)
                  + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(longitude - lon) / 2), 2))), l.loc_id)) AS country
  FROM (SELECT DISTINCT city_name, latitude, longitude FROM u) p JOIN locations l ON l.name = p.city_name
  WHERE l.country IS NOT NULL AND l.lat IS NOT NULL AND NOT isnan(l.lat) AND l.lon IS NOT NULL AND NOT isnan(l.lon)
  GROUP BY ALL
), c AS (
  SELECT n.country, u.m AS "month", u.value FROM u LEFT JOIN nearest n USING (city_name, latitude, longitude)
)
SELECT CASE GROUPING(country, "month") WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' WHEN 2 THEN 'month' ELSE 'world' END AS level,
       country, "month", count(*) AS n, avg(value) AS pm25_mean, max(value) AS pm25_max
FROM c GROUP BY GROUPING SETS ((country, "month"), (country), ("month"), ())
