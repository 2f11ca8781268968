-- Rows per date in the formatted air layer after 2026-06-02 is rewritten with no rows.
SELECT ds, count(*) AS n_rows FROM air_raw WHERE ds <> DATE '2026-06-02' GROUP BY ds
