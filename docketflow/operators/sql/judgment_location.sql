-- Each judgment row with its case's overview location.
WITH s AS (SELECT max(snapshot_date) AS d FROM case_overviews)
SELECT j.id, j.filing_year, j.case_code, j.case_type, j.party, j.decision, j.date, o.location
FROM (SELECT * FROM judgments WHERE snapshot_date = (SELECT d FROM s)) j
LEFT JOIN (SELECT case_code, location FROM case_overviews WHERE snapshot_date = (SELECT d FROM s)) o USING (case_code)
