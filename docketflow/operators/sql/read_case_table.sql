-- Every case_events row of the latest snapshot.
SELECT * FROM case_events WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
