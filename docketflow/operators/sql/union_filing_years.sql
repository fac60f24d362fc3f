-- Judgments of the latest snapshot for filing years 2020, 2021, 2022, tagged with the year's list position.
SELECT CASE filing_year WHEN 2020 THEN 1 WHEN 2021 THEN 2 WHEN 2022 THEN 3 END AS source_ord,
       id, case_code, case_type, party, decision, date, filing_year
FROM judgments
WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND filing_year IN (2020, 2021, 2022)
