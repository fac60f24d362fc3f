-- Judgments that still stand: no supplemental type, no vacated or set-aside decision (NULL text kept).
SELECT id, filing_year, case_code, case_type, party, decision,
       try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS date
FROM judgments
WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
  AND NOT coalesce(regexp_matches(case_type, '(?i)supplemental'), false)
  AND NOT coalesce(regexp_matches(decision, '(?i)vacated|set aside|set-aside'), false)
