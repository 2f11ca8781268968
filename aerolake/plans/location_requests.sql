-- One request URL per monitoring point with coordinates and per feed.
SELECT l.loc_id, l.name, f.feed,
       f.endpoint || '?latitude=' || CAST(l.lat AS VARCHAR) || '&longitude='
         || CAST(l.lon AS VARCHAR) || '&' || f.params AS url
FROM locations l CROSS JOIN feeds f
WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL
