-- Per exact city and UTC reading day: snapshots and mean weather.
WITH w AS (
  SELECT city_name, ISO_UTC[struct_extract(current_weather, 'time')] AS t,
         struct_extract(current_weather, 'temperature') AS temperature,
         struct_extract(current_weather, 'windspeed') AS windspeed,
         struct_extract("current", 'precipitation') AS precipitation
  FROM (SELECT DISTINCT * FROM weather_raw) r
)
SELECT city_name, CAST(t AS DATE) AS reading_day, count(*) AS n,
       avg(temperature) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS temperature_mean,
       avg(windspeed) FILTER (WHERE windspeed IS NOT NULL AND NOT isnan(windspeed)) AS windspeed_mean,
       avg(precipitation) FILTER (WHERE precipitation IS NOT NULL AND NOT isnan(precipitation)) AS precipitation_mean
FROM w WHERE t IS NOT NULL GROUP BY city_name, reading_day
