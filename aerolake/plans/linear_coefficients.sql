-- Per date: the unique least-squares intercept and slopes, else nulls.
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

), moments AS (
  SELECT ds, count(*) AS n, avg(value) AS my, avg(temperature) AS m1, avg(windspeed) AS m2,
         var_pop(temperature) AS v11, var_pop(windspeed) AS v22,
         covar_pop(temperature, windspeed) AS v12,
         covar_pop(temperature, value) AS c1y, covar_pop(windspeed, value) AS c2y
  FROM complete GROUP BY ds
), solved AS (
  SELECT *, v11 * v22 - v12 * v12 AS det,
         v11 > 0 AND v22 > 0 AND v11 * v22 - v12 * v12 > 1e-9 * v11 * v22 AS full_rank,
         v11 > 1e-9 * greatest(abs(m1), 1.0) * greatest(abs(m1), 1.0) AS only1,
         v22 > 1e-9 * greatest(abs(m2), 1.0) * greatest(abs(m2), 1.0) AS only2
  FROM moments
), coef AS (
  SELECT ds, n, full_rank, my, m1, m2,
         CASE WHEN full_rank THEN (c1y * v22 - c2y * v12) / det
              WHEN only1 THEN c1y / v11 ELSE 0 END AS b1,
         CASE WHEN full_rank THEN (c2y * v11 - c1y * v12) / det
              WHEN NOT only1 AND only2 THEN c2y / v22 ELSE 0 END AS b2
  FROM solved
)
SELECT ds, n,
       CASE WHEN full_rank THEN my - b1 * m1 - b2 * m2 END AS intercept,
       CASE WHEN full_rank THEN b1 END AS coef_temperature,
       CASE WHEN full_rank THEN b2 END AS coef_windspeed
FROM coef
