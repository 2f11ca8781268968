-- Per feed, landing date and field: rows and rows lacking a usable value.
WITH a AS (
  SELECT ds, latitude, longitude, struct_extract("current", 'pm2_5') AS value,
         struct_extract("current", 'pm10') AS pm10,
         ISO_UTC[struct_extract("current", 'time')] AS timestamp_utc
  FROM air_raw
), w AS (
  SELECT ds, latitude, struct_extract(current_weather, 'temperature') AS temperature,
         struct_extract(current_weather, 'windspeed') AS windspeed,
         ISO_UTC[struct_extract(current_weather, 'time')] AS weather_time_utc,
         struct_extract("current", 'precipitation') AS precipitation
  FROM weather_raw
), ag AS (
  SELECT ds, count(*) AS n_rows,
         count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) AS latitude,
         count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) AS longitude,
         count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS value,
         count(*) FILTER (WHERE pm10 IS NULL OR isnan(pm10)) AS pm10,
         count(*) FILTER (WHERE timestamp_utc IS NULL) AS timestamp_utc
  FROM a GROUP BY ds
), wg AS (
  SELECT ds, count(*) AS n_rows,
         count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) AS latitude,
         count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS temperature,
         count(*) FILTER (WHERE windspeed IS NULL OR isnan(windspeed)) AS windspeed,
         count(*) FILTER (WHERE weather_time_utc IS NULL) AS weather_time_utc,
         count(*) FILTER (WHERE precipitation IS NULL OR isnan(precipitation)) AS precipitation
  FROM w GROUP BY ds
)
SELECT 'air_quality' AS feed, ds, field, n_rows, missing FROM ag
  UNPIVOT (missing FOR field IN (latitude, longitude, value, pm10, timestamp_utc))
UNION ALL
SELECT 'weather' AS feed, ds, field, n_rows, missing FROM wg
  UNPIVOT (missing FOR field IN (latitude, temperature, windspeed, weather_time_utc, precipitation))
