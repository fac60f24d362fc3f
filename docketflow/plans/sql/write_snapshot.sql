-- Rows of each case table in the latest snapshot, which is what the store holds after the write.
WITH s AS (SELECT max(snapshot_date) AS d FROM case_overviews)
SELECT 'case_overviews' AS table_name, count(*)::BIGINT AS stored_rows FROM case_overviews WHERE snapshot_date = (SELECT d FROM s)
UNION ALL SELECT 'case_parties', count(*)::BIGINT FROM case_parties WHERE snapshot_date = (SELECT d FROM s)
UNION ALL SELECT 'lawyers', count(*)::BIGINT FROM lawyers WHERE snapshot_date = (SELECT d FROM s)
UNION ALL SELECT 'judgments', count(*)::BIGINT FROM judgments WHERE snapshot_date = (SELECT d FROM s)
UNION ALL SELECT 'files', count(*)::BIGINT FROM files WHERE snapshot_date = (SELECT d FROM s)
UNION ALL SELECT 'case_events', count(*)::BIGINT FROM case_events WHERE snapshot_date = (SELECT d FROM s)
