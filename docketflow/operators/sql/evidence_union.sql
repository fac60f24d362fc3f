-- Cases with a docket event or a judgment in the latest snapshot.
WITH s AS (SELECT max(snapshot_date) AS d FROM case_overviews)
SELECT case_code FROM case_events WHERE snapshot_date = (SELECT d FROM s)
UNION
SELECT case_code FROM judgments WHERE snapshot_date = (SELECT d FROM s)
