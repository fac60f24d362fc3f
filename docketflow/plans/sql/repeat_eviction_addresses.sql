-- Normalised defendant addresses found in two or more cases, with filing range.
WITH a AS (
  SELECT DISTINCT upper(trim(regexp_replace(addr, '[\s\x{00A0}]+', ' ', 'g'))) AS address, case_code
  FROM case_parties WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND party_side = 'Defendant' AND addr IS NOT NULL
),
o AS (SELECT case_code, try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS d FROM case_overviews WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews))
SELECT address, count(DISTINCT a.case_code)::BIGINT AS cases, min(o.d) AS first_filed, max(o.d) AS last_filed
FROM a LEFT JOIN o USING (case_code) GROUP BY address HAVING count(DISTINCT a.case_code) >= 2
