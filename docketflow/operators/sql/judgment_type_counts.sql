-- Judgment rows per case and type, NULL type its own value.
SELECT case_code, case_type, count(*)::BIGINT AS n
FROM judgments WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
GROUP BY case_code, case_type
