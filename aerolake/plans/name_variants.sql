-- Canonical names (NFC, trimmed, lower case) with more than one exact spelling.
WITH c AS (
  SELECT name, lower(trim(nfc_normalize(name))) AS canonical FROM locations
)
SELECT canonical, list_sort(list_distinct(list(name))) AS spellings, count(*) AS points
FROM c GROUP BY canonical HAVING count(DISTINCT name) > 1
