-- Previous-snapshot overviews whose case is absent from the current snapshot.
WITH d AS (SELECT DISTINCT snapshot_date AS sd FROM case_overviews),
cur AS (SELECT max(sd) AS sd FROM d),
prev AS (SELECT max(sd) AS sd FROM d WHERE sd < (SELECT sd FROM cur))
SELECT * FROM case_overviews p WHERE p.snapshot_date = (SELECT sd FROM prev)
  AND NOT EXISTS (SELECT 1 FROM case_overviews c WHERE c.snapshot_date = (SELECT sd FROM cur) AND c.case_code = p.case_code)
