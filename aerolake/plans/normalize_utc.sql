-- Formatted weather with its reading time as a UTC instant.
SELECT ds, city_name,
       struct_extract(current_weather, 'temperature') AS temperature,
       struct_extract(current_weather, 'windspeed') AS windspeed,
       struct_extract(current_weather, 'time') AS weather_time,
       ISO_UTC[struct_extract(current_weather, 'time')] AS weather_time_utc
FROM weather_raw
