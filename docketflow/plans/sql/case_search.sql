-- Overviews with a 22LT number filed in 2022.
SELECT case_code, style, case_type, d AS date, url, status, location, filing_year
FROM (SELECT *, try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS d FROM case_overviews WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews))
WHERE starts_with(case_code, '22LT') AND d BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
