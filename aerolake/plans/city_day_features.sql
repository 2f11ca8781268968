-- One row per exact city and UTC reading day with both feeds: day-grain means.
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

), a AS (
  SELECT city_name, CAST(timestamp_utc AS DATE) AS reading_day, count(*) AS n_air,
         avg(uv) AS pm25_mean, avg(upm10) AS pm10_mean
  FROM u WHERE timestamp_utc IS NOT NULL GROUP BY city_name, reading_day
), w0 AS (
  SELECT city_name, ISO_UTC[struct_extract(current_weather, 'time')] AS t,
         struct_extract(current_weather, 'temperature') AS temperature,
         struct_extract(current_weather, 'windspeed') AS windspeed
  FROM (SELECT DISTINCT * FROM weather_raw) r
), w AS (
  SELECT city_name, CAST(t AS DATE) AS reading_day, count(*) AS n_weather,
         avg(temperature) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS temperature_mean,
         avg(windspeed) FILTER (WHERE windspeed IS NOT NULL AND NOT isnan(windspeed)) AS windspeed_mean
  FROM w0 WHERE t IS NOT NULL GROUP BY city_name, reading_day
)
SELECT a.city_name, a.reading_day, a.n_air, w.n_weather, a.pm25_mean, a.pm10_mean,
       w.temperature_mean, w.windspeed_mean
FROM a JOIN w ON a.city_name = w.city_name AND a.reading_day = w.reading_day
