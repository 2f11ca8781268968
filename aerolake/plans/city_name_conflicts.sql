-- Names shared by places whose coordinates span more than one degree.
SELECT name, count(*) AS points, min(lat) AS lat_min, max(lat) AS lat_max,
       min(lon) AS lon_min, max(lon) AS lon_max,
       list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))) AS countries
FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY name
HAVING max(lat) - min(lat) > 1.0 OR max(lon) - min(lon) > 1.0
