-- Per case: count, distinct types (NULL as one), joined distinct types by first occurrence, latest date.
WITH e AS (
  SELECT id, filing_year, case_code, case_type,
         try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS date
  FROM judgments
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
    AND NOT coalesce(regexp_matches(case_type, '(?i)supplemental'), false)
    AND NOT coalesce(regexp_matches(decision, '(?i)vacated|set aside|set-aside'), false)
),
c AS (SELECT case_code, max(date) AS md FROM e GROUP BY case_code HAVING count(date) = count(*)),
l AS (SELECT e.*, coalesce(case_type, 'NA') AS t FROM e JOIN c USING (case_code) WHERE e.date = c.md),
d AS (
  SELECT case_code, string_agg(t, '; ' ORDER BY filing_year, id) AS judgment FROM (
    SELECT *, row_number() OVER (PARTITION BY case_code, t ORDER BY filing_year, id) AS rn FROM l
  ) WHERE rn = 1 GROUP BY case_code
)
SELECT case_code, count(*)::BIGINT AS n, count(DISTINCT t)::BIGINT AS nDistinct, any_value(d.judgment) AS judgment,
       max(date) AS maxDate
FROM l JOIN d USING (case_code) GROUP BY case_code
