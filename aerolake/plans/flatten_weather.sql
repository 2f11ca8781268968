-- Formatted weather: readings and the time text as landed.
SELECT ds, city_name,
       struct_extract(current_weather, 'temperature') AS temperature,
       struct_extract(current_weather, 'windspeed') AS windspeed,
       struct_extract(current_weather, 'time') AS weather_time
FROM weather_raw
