-- Per table and snapshot: rows, orphans, unparseable dates and repeats ignoring id.
WITH ov AS (SELECT DISTINCT snapshot_date, case_code FROM case_overviews)
SELECT 'case_overviews' AS table_name, snapshot_date, count(*)::BIGINT AS n_rows, 0::BIGINT AS n_orphans,
  count(*) FILTER (WHERE try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y') IS NULL)::BIGINT AS n_bad_dates,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_overviews c2 WHERE c2.snapshot_date = c.snapshot_date)))::BIGINT AS n_repeated
FROM case_overviews c GROUP BY snapshot_date
UNION ALL
SELECT 'case_parties', snapshot_date, count(*)::BIGINT,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ov WHERE ov.snapshot_date = t.snapshot_date AND ov.case_code = t.case_code))::BIGINT,
  0::BIGINT,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM case_parties t2 WHERE t2.snapshot_date = t.snapshot_date)))::BIGINT
FROM case_parties t GROUP BY snapshot_date
UNION ALL
SELECT 'lawyers', snapshot_date, count(*)::BIGINT,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ov WHERE ov.snapshot_date = t.snapshot_date AND ov.case_code = t.case_code))::BIGINT,
  0::BIGINT,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM lawyers t2 WHERE t2.snapshot_date = t.snapshot_date)))::BIGINT
FROM lawyers t GROUP BY snapshot_date
UNION ALL
SELECT 'judgments', snapshot_date, count(*)::BIGINT,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ov WHERE ov.snapshot_date = t.snapshot_date AND ov.case_code = t.case_code))::BIGINT,
  count(*) FILTER (WHERE try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y') IS NULL)::BIGINT,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM judgments t2 WHERE t2.snapshot_date = t.snapshot_date)))::BIGINT
FROM judgments t GROUP BY snapshot_date
UNION ALL
SELECT 'case_events', snapshot_date, count(*)::BIGINT,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ov WHERE ov.snapshot_date = t.snapshot_date AND ov.case_code = t.case_code))::BIGINT,
  count(*) FILTER (WHERE try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y') IS NULL)::BIGINT,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM case_events t2 WHERE t2.snapshot_date = t.snapshot_date)))::BIGINT
FROM case_events t GROUP BY snapshot_date
UNION ALL
SELECT 'files', snapshot_date, count(*)::BIGINT,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ov WHERE ov.snapshot_date = t.snapshot_date AND ov.case_code = t.case_code))::BIGINT,
  0::BIGINT,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM files t2 WHERE t2.snapshot_date = t.snapshot_date)))::BIGINT
FROM files t GROUP BY snapshot_date
