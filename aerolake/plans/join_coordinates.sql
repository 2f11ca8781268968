-- Air and weather readings in the same 0.5-degree grid cell and UTC hour, names ignored.
WITH a AS (
  SELECT ds, city_name, latitude, longitude,
         struct_extract("current", 'pm2_5') AS value, struct_extract("current", 'pm10') AS pm10,
         ISO_UTC[struct_extract("current", 'time')] AS timestamp_utc
  FROM air_raw
), w AS (
  SELECT city_name AS weather_city_name, latitude AS wlat, longitude AS wlon,
         struct_extract(current_weather, 'temperature') AS temperature,
         struct_extract(current_weather, 'windspeed') AS windspeed,
         struct_extract(current_weather, 'time') AS weather_time,
         ISO_UTC[struct_extract(current_weather, 'time')] AS wt
  FROM weather_raw
)
SELECT a.ds, a.city_name, w.weather_city_name, a.latitude, a.longitude, a.value, a.pm10,
       a.timestamp_utc, w.temperature, w.windspeed, w.weather_time
FROM a JOIN w
  ON floor(a.latitude / 0.5) = floor(w.wlat / 0.5) AND floor(a.longitude / 0.5) = floor(w.wlon / 0.5)
 AND date_trunc('hour', a.timestamp_utc) = date_trunc('hour', w.wt)
