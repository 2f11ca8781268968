-- Requests none of whose attempts landed a payload, with their last attempt.
WITH a AS (
  SELECT DISTINCT ON (fetch_id) * FROM fetches
), f AS (
  SELECT *, coalesce((status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'), false) AS ok,
         row_number() OVER (PARTITION BY feed, loc_id, ds ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM a
)
SELECT feed, loc_id, ds, max(name) FILTER (WHERE rn = 1) AS name, count(*) AS attempts,
       max(status) FILTER (WHERE rn = 1) AS last_status
FROM f GROUP BY feed, loc_id, ds HAVING NOT bool_or(ok)
