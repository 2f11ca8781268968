-- Per exact city and grid point: usable readings, mean and max PM2.5, geo point.
WITH air AS (
  SELECT ds, city_name, latitude, longitude,
         struct_extract("current", 'pm2_5') AS value,
         struct_extract("current", 'pm10') AS pm10,
         ISO_UTC[struct_extract("current", 'time')] AS timestamp_utc
  FROM (SELECT DISTINCT * FROM air_raw) r
), u AS (
  SELECT *, CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END AS uv,
            CASE WHEN pm10 IS NOT NULL AND NOT isnan(pm10) THEN pm10 END AS upm10
  FROM air
)
SELECT city_name, latitude, longitude, {'lat': latitude, 'lon': longitude} AS location,
       count(uv) AS n, avg(uv) AS pm25_mean, max(uv) AS pm25_max
FROM u WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY city_name, latitude, longitude
