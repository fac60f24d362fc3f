-- Per merged table: current rows, previous rows carried forward, and their sum.
WITH d AS (SELECT DISTINCT snapshot_date AS sd FROM case_overviews),
cur AS (SELECT max(sd) AS sd FROM d),
prev AS (SELECT max(sd) AS sd FROM d WHERE sd < (SELECT sd FROM cur)),
counts AS (
SELECT 'case_overviews' AS table_name,
  (SELECT count(*) FROM case_overviews WHERE snapshot_date = (SELECT sd FROM cur))::BIGINT AS current_rows,
  (SELECT count(*) FROM case_overviews p WHERE p.snapshot_date = (SELECT sd FROM prev)
     AND NOT EXISTS (SELECT 1 FROM case_overviews c WHERE c.snapshot_date = (SELECT sd FROM cur) AND c.case_code = p.case_code))::BIGINT AS carried_rows
UNION ALL
SELECT 'case_parties' AS table_name,
  (SELECT count(*) FROM case_parties WHERE snapshot_date = (SELECT sd FROM cur))::BIGINT AS current_rows,
  (SELECT count(*) FROM case_parties p WHERE p.snapshot_date = (SELECT sd FROM prev)
     AND NOT EXISTS (SELECT 1 FROM case_parties c WHERE c.snapshot_date = (SELECT sd FROM cur) AND c.case_code = p.case_code))::BIGINT AS carried_rows
UNION ALL
SELECT 'lawyers' AS table_name,
  (SELECT count(*) FROM lawyers WHERE snapshot_date = (SELECT sd FROM cur))::BIGINT AS current_rows,
  (SELECT count(*) FROM lawyers p WHERE p.snapshot_date = (SELECT sd FROM prev)
     AND NOT EXISTS (SELECT 1 FROM lawyers c WHERE c.snapshot_date = (SELECT sd FROM cur) AND c.case_code = p.case_code))::BIGINT AS carried_rows
UNION ALL
SELECT 'judgments' AS table_name,
  (SELECT count(*) FROM judgments WHERE snapshot_date = (SELECT sd FROM cur))::BIGINT AS current_rows,
  (SELECT count(*) FROM judgments p WHERE p.snapshot_date = (SELECT sd FROM prev)
     AND NOT EXISTS (SELECT 1 FROM judgments c WHERE c.snapshot_date = (SELECT sd FROM cur) AND c.case_code = p.case_code))::BIGINT AS carried_rows
UNION ALL
SELECT 'case_events' AS table_name,
  (SELECT count(*) FROM case_events WHERE snapshot_date = (SELECT sd FROM cur))::BIGINT AS current_rows,
  (SELECT count(*) FROM case_events p WHERE p.snapshot_date = (SELECT sd FROM prev)
     AND NOT EXISTS (SELECT 1 FROM case_events c WHERE c.snapshot_date = (SELECT sd FROM cur) AND c.case_code = p.case_code))::BIGINT AS carried_rows
)
SELECT table_name, current_rows, carried_rows, current_rows + carried_rows AS merged_rows FROM counts
