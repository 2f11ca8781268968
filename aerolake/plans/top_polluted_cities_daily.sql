-- Per reading day, the ten cities with the highest mean PM2.5.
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

), daily AS (SELECT city_name, CAST(timestamp_utc AS DATE) AS reading_day, count(uv) AS n,
       round(CAST(sum(CAST(uv AS DECIMAL(38,12))) AS DOUBLE) / count(uv), 12) AS pm25_mean,
       max(uv) AS pm25_max, avg(upm10) AS pm10_mean
FROM u WHERE timestamp_utc IS NOT NULL GROUP BY city_name, reading_day)
SELECT reading_day, CAST(position AS INTEGER) AS position, city_name, pm25_mean, n FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_day ORDER BY pm25_mean DESC, city_name ASC) AS position
  FROM daily WHERE n >= 1
) t WHERE position <= 10
