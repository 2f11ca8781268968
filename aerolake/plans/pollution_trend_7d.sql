-- Rolling seven-day mean PM2.5 per city for each reading day.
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

), daily AS (
  SELECT city_name, CAST(timestamp_utc AS DATE) AS reading_day, count(uv) AS n, sum(uv) AS s
  FROM u WHERE timestamp_utc IS NOT NULL GROUP BY city_name, reading_day
), w AS (
  SELECT city_name, reading_day,
         sum(n) OVER (PARTITION BY city_name ORDER BY reading_day
                      RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS n7,
         sum(s) OVER (PARTITION BY city_name ORDER BY reading_day
                      RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS s7
  FROM daily
)
SELECT city_name, reading_day, CAST(n7 AS BIGINT) AS n_7d, CASE WHEN n7 > 0 THEN s7 / n7 END AS pm25_mean_7d
FROM w
