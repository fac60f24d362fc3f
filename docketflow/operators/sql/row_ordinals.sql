-- Position of each event in its case by (filing_year, id).
SELECT case_code, filing_year, id, row_number() OVER (PARTITION BY case_code ORDER BY filing_year, id)::BIGINT AS ordinal
FROM case_events WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
