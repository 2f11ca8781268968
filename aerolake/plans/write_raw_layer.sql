-- Per feed and run date: the usable payloads held by the raw layer.
SELECT feed, ds, count(DISTINCT fetch_id) AS payloads
FROM fetches WHERE (status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT')
GROUP BY feed, ds
