-- Each formatted air reading with the first reason it cannot be used, or null.
WITH a AS (
  SELECT ds, city_name, latitude, longitude, struct_extract("current", 'pm2_5') AS value,
         struct_extract("current", 'pm10') AS pm10,
         ISO_UTC[struct_extract("current", 'time')] AS timestamp_utc,
         "current" IS NULL AS no_reading
  FROM air_raw
)
SELECT ds, city_name, latitude, longitude, value, pm10, timestamp_utc,
       CASE WHEN no_reading THEN 'no_reading'
            WHEN timestamp_utc IS NULL THEN 'bad_time'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
            WHEN value IS NULL OR isnan(value) THEN 'no_pm25'
            WHEN value < 0 THEN 'negative_pm25' END AS reason
FROM a
