-- Responses whose status is exactly 200, as logged.
SELECT * FROM fetches WHERE status = 200
