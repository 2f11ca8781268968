-- Distinct attempts without a payload, with the reason and whether the request recovered.
WITH a AS (
  SELECT DISTINCT ON (fetch_id) * FROM fetches
), f AS (
  SELECT *, coalesce((status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'), false) AS ok FROM a
)
SELECT fetch_id, feed, loc_id, name, ds, fetched_at, status,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
            ELSE 'bad_body' END AS reason,
       coalesce(bool_or(ok) OVER (PARTITION BY feed, loc_id, ds), false) AS recovered
FROM f QUALIFY NOT ok
