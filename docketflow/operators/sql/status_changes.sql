-- Cases in both snapshots whose status differs (NULL-safe).
WITH d AS (SELECT DISTINCT snapshot_date AS sd FROM case_overviews),
cur AS (SELECT max(sd) AS sd FROM d),
prev AS (SELECT max(sd) AS sd FROM d WHERE sd < (SELECT sd FROM cur))
SELECT c.case_code, c.filing_year, c.location, p.status AS old_status, c.status AS new_status
FROM (SELECT * FROM case_overviews WHERE snapshot_date = (SELECT sd FROM cur)) c
JOIN (SELECT * FROM case_overviews WHERE snapshot_date = (SELECT sd FROM prev)) p USING (case_code, filing_year)
WHERE p.status IS DISTINCT FROM c.status
