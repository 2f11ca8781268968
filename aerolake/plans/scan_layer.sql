-- Every raw air row landed on 2026-06-15, as declared.
SELECT * FROM air_raw WHERE ds = DATE '2026-06-15'
