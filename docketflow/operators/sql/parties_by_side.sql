-- Defendant rows of the latest snapshot.
SELECT * FROM case_parties
WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND party_side = 'Defendant'
