-- Complete rows with the feature list [temperature, windspeed].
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
SELECT *, [temperature, windspeed] AS features FROM complete
