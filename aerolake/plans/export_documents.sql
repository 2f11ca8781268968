-- Per date: JSON Lines written, one per distinct document.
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

), fit_dates AS (
  SELECT DISTINCT ds FROM complete
), combined AS (
  SELECT * FROM complete
  UNION ALL
  SELECT * FROM joined WHERE ds NOT IN (SELECT ds FROM fit_dates)
), docs AS (
  SELECT DISTINCT ds, city_name,
         CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
         CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude,
         CASE WHEN NOT isnan(value) THEN value END AS value,
         CASE WHEN NOT isnan(pm10) THEN pm10 END AS pm10, timestamp_utc,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
         CASE WHEN NOT isnan(windspeed) THEN windspeed END AS windspeed, weather_time
  FROM combined
), checked AS (
  SELECT *,
         (latitude IS NULL OR longitude IS NULL
          OR (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180))
         AND (weather_time IS NULL
              OR ISO_UTC[CASE WHEN regexp_full_match(weather_time, '\d{4}-\d{2}-\d{2}') THEN weather_time || 'T00:00' ELSE weather_time END] IS NOT NULL)
         AS accepted
  FROM docs
)
SELECT ds, count(*) AS lines FROM checked GROUP BY ds
