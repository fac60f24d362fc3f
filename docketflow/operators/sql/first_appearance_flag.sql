-- Per case with events: a first-appearance title dated strictly before 2022-09-09.
SELECT case_code, max(CASE WHEN title IN ('Hearing - Landlord/Tenant', 'Hearing - Initial Appearance', 'Hearing', 'Appearance')
  AND try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE < DATE '2022-09-09'
  THEN 1 ELSE 0 END) AS FA
FROM case_events WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
GROUP BY case_code
