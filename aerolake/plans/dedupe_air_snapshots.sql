-- One formatted reading per key: latest landing, then greatest PM2.5, then PM10.
WITH f AS (
  SELECT ds, city_name, latitude, longitude,
         struct_extract("current", 'pm2_5') AS value,
         struct_extract("current", 'pm10') AS pm10,
         ISO_UTC[struct_extract("current", 'time')] AS timestamp_utc
  FROM air_raw
)
SELECT ds, city_name, latitude, longitude, value, pm10, timestamp_utc, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name, latitude, longitude, timestamp_utc
                               ORDER BY ds DESC, (value IS NOT NULL AND NOT isnan(value)) DESC,
    CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value ELSE 0 END DESC,
    coalesce(isnan(value), false) DESC,
    (pm10 IS NOT NULL AND NOT isnan(pm10)) DESC,
    CASE WHEN pm10 IS NOT NULL AND NOT isnan(pm10) THEN pm10 ELSE 0 END DESC,
    coalesce(isnan(pm10), false) DESC) AS rn,
         count(*) OVER (PARTITION BY city_name, latitude, longitude, timestamp_utc) AS copies
  FROM f
) t WHERE rn = 1
