-- Per feed and run date: attempts by outcome and the share of points that landed.
WITH a AS (
  SELECT DISTINCT ON (fetch_id) * FROM fetches
), f AS (
  SELECT *, coalesce((status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'), false) AS ok FROM a
)
SELECT feed, ds, count(*) AS attempts,
       count(*) FILTER (WHERE ok) AS ok,
       count(*) FILTER (WHERE status = 200 AND NOT ok) AS bad_body,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
       count(*) FILTER (WHERE status IS NULL) AS no_response,
       count(DISTINCT loc_id) AS points,
       count(DISTINCT loc_id) FILTER (WHERE ok) AS landed,
       count(DISTINCT loc_id) FILTER (WHERE ok) / count(DISTINCT loc_id) AS success_rate
FROM f GROUP BY feed, ds
