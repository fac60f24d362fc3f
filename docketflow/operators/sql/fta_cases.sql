-- Distinct cases with a result of exactly 'FTA - Default' or 'Failure to Appear'.
SELECT DISTINCT case_code, 1 AS FTA FROM case_events
WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND result IN ('FTA - Default', 'Failure to Appear')
