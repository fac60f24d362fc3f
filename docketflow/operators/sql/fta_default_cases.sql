-- Distinct cases with a result of exactly 'FTA - Default'.
SELECT DISTINCT case_code, 1 AS FTADefault FROM case_events
WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND result = 'FTA - Default'
