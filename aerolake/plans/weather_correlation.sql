-- Pearson r of PM2.5 and PM10 with temperature and wind speed, per city and overall.
WITH air AS (
  SELECT ds, city_name, latitude, longitude,
         struct_extract("current", 'pm2_5') AS value,
         struct_extract("current", 'pm10') AS pm10,
         ISO_UTC[struct_extract("current", 'time')] AS timestamp_utc
  FROM air_raw
), weather AS (
  SELECT ds, city_name,
         struct_extract(current_weather, 'temperature') AS temperature,
         struct_extract(current_weather, 'windspeed') AS windspeed,
         struct_extract(current_weather, 'time') AS weather_time
  FROM weather_raw
), joined AS (
  SELECT a.ds, a.city_name, a.latitude, a.longitude, a.value, a.pm10, a.timestamp_utc,
         w.temperature, w.windspeed, w.weather_time
  FROM air a JOIN weather w ON a.ds = w.ds AND a.city_name = w.city_name
), complete AS (
  SELECT * FROM joined
  WHERE value IS NOT NULL AND NOT isnan(value) AND temperature IS NOT NULL
    AND NOT isnan(temperature) AND windspeed IS NOT NULL AND NOT isnan(windspeed)
)
, pairs AS (
  SELECT city_name, 'pm2_5' AS pollutant, 'temperature' AS factor, value AS x, temperature AS y FROM joined
  UNION ALL SELECT city_name, 'pm2_5', 'windspeed', value, windspeed FROM joined
  UNION ALL SELECT city_name, 'pm10', 'temperature', pm10, temperature FROM joined
  UNION ALL SELECT city_name, 'pm10', 'windspeed', pm10, windspeed FROM joined
), usable AS (
  SELECT city_name, pollutant, factor,
         CASE WHEN x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y) THEN x END AS x,
         CASE WHEN x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y) THEN y END AS y
  FROM pairs
), g AS (
  SELECT city_name, pollutant, factor, count(x) AS n, covar_pop(x, y) AS c,
         stddev_pop(x) AS sx, stddev_pop(y) AS sy
  FROM usable GROUP BY GROUPING SETS ((city_name, pollutant, factor), (pollutant, factor))
)
SELECT city_name, pollutant, factor, n,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN greatest(-1.0, least(1.0, c / (sx * sy))) END AS r
FROM g
