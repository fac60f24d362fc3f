-- Overviews of the latest snapshot.
SELECT * FROM case_overviews WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
