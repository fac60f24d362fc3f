-- Per case with events: any title containing 'writ', ignoring case.
SELECT case_code, max(CASE WHEN coalesce(regexp_matches(title, '(?i)writ'), false) THEN 1 ELSE 0 END) AS writ
FROM case_events WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
GROUP BY case_code
