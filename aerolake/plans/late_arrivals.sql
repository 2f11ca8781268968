-- Per feed, landing date and lag in days: distinct raw rows landed.
WITH r AS (
  SELECT 'air_quality' AS feed, ds, ISO_UTC[struct_extract("current", 'time')] AS t
  FROM (SELECT DISTINCT * FROM air_raw) a
  UNION ALL
  SELECT 'weather' AS feed, ds, ISO_UTC[struct_extract(current_weather, 'time')] AS t
  FROM (SELECT DISTINCT * FROM weather_raw) w
)
SELECT feed, ds, CAST(ds - CAST(t AS DATE) AS INTEGER) AS lag_days, count(*) AS n_rows
FROM r WHERE t IS NOT NULL GROUP BY feed, ds, lag_days
