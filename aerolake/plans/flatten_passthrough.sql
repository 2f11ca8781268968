-- Nested input flattened; the flat result passed through unchanged.
SELECT ds, city_name, latitude, longitude,
       struct_extract("current", 'pm2_5') AS value,
       struct_extract("current", 'pm10') AS pm10,
       ISO_UTC[struct_extract("current", 'time')] AS timestamp_utc
FROM air_raw
