-- Days from filing to the final judgment, per case with both.
WITH e AS (
  SELECT id, filing_year, case_code, case_type, try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS date
  FROM judgments
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
    AND NOT coalesce(regexp_matches(case_type, '(?i)supplemental'), false)
    AND NOT coalesce(regexp_matches(decision, '(?i)vacated|set aside|set-aside'), false)
),
c AS (SELECT case_code, max(date) AS md FROM e GROUP BY case_code HAVING count(date) = count(*)),
l AS (SELECT e.*, coalesce(case_type, 'NA') AS t FROM e JOIN c USING (case_code) WHERE e.date = c.md),
fin AS (
  SELECT case_code, string_agg(t, '; ' ORDER BY filing_year, id) AS final_text FROM (
    SELECT *, row_number() OVER (PARTITION BY case_code, t ORDER BY filing_year, id) AS rn FROM l
  ) WHERE rn = 1 GROUP BY case_code
),
lien AS (
  SELECT case_code,
    max(CASE WHEN coalesce(regexp_matches(case_type, '(?i)lien'), false)
              AND NOT coalesce(regexp_matches(decision, '(?i)vacated'), false) THEN 1 ELSE 0 END) AS lien,
    max(CASE WHEN coalesce(regexp_matches(decision, '(?i)stip'), false) THEN 1 ELSE 0 END) AS sa_j,
    max(CASE WHEN coalesce(regexp_matches(decision, '(?i)FTA|default'), false) THEN 1 ELSE 0 END) AS def_j
  FROM judgments WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) GROUP BY case_code
),
dt AS (SELECT case_code, max(date) AS maxDate FROM l GROUP BY case_code),
o AS (SELECT case_code, location, try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS filed FROM case_overviews WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews))
SELECT o.case_code, o.location, o.filed, dt.maxDate, datediff('day', o.filed, dt.maxDate)::INTEGER AS days,
  CASE WHEN strpos(fin.final_text, ';') > 0 THEN 'MULTIPLE' ELSE fin.final_text END AS judgment
FROM o JOIN dt USING (case_code) JOIN fin USING (case_code) WHERE o.filed IS NOT NULL
