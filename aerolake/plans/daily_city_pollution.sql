-- Per exact city and UTC reading day: count, mean and max PM2.5 and mean PM10.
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
)
SELECT city_name, CAST(timestamp_utc AS DATE) AS reading_day, count(uv) AS n, avg(uv) AS pm25_mean,
       max(uv) AS pm25_max, avg(upm10) AS pm10_mean
FROM u WHERE timestamp_utc IS NOT NULL GROUP BY city_name, reading_day
