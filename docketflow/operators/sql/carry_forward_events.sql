-- Current case_events rows plus previous-snapshot rows of cases with no current row.
WITH d AS (SELECT DISTINCT snapshot_date AS sd FROM case_overviews),
cur AS (SELECT max(sd) AS sd FROM d),
prev AS (SELECT max(sd) AS sd FROM d WHERE sd < (SELECT sd FROM cur))
SELECT * FROM case_events WHERE snapshot_date = (SELECT sd FROM cur)
UNION ALL
SELECT * FROM case_events p WHERE p.snapshot_date = (SELECT sd FROM prev)
  AND NOT EXISTS (SELECT 1 FROM case_events c WHERE c.snapshot_date = (SELECT sd FROM cur) AND c.case_code = p.case_code)
