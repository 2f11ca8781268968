-- Each distinct reading-time text of the air feed and the UTC instant it denotes.
SELECT time_text, ISO_UTC[time_text] AS timestamp_utc
FROM (SELECT DISTINCT struct_extract("current", 'time') AS time_text FROM air_raw) t
WHERE time_text IS NOT NULL
