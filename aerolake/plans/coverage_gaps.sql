-- Per monitoring point with coordinates: days of the span with a landed air payload.
WITH landed AS (
  SELECT loc_id, count(DISTINCT ds) AS landed_days, min(ds) AS first_landed, max(ds) AS last_landed
  FROM fetches
  WHERE feed = 'air_quality' AND ds BETWEEN DATE '2026-05-12' AND DATE '2026-11-07'
    AND coalesce((status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'), false)
  GROUP BY loc_id
)
SELECT l.loc_id, l.name, coalesce(d.landed_days, 0) AS landed_days,
       180 - coalesce(d.landed_days, 0) AS missing_days, d.first_landed, d.last_landed
FROM locations l LEFT JOIN landed d ON l.loc_id = d.loc_id
WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL
