-- Per court and day with a decision: cases at risk, cases decided, and the share still undecided.
WITH s AS (SELECT max(snapshot_date) AS sd FROM case_overviews),
e AS (
  SELECT case_code, case_type, try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS date
  FROM judgments
  WHERE snapshot_date = (SELECT sd FROM s)
    AND NOT coalesce(regexp_matches(case_type, '(?i)supplemental'), false)
    AND NOT coalesce(regexp_matches(decision, '(?i)vacated|set aside|set-aside'), false)
),
j AS (SELECT case_code, CASE WHEN count(date) = count(*) THEN max(date) END AS md FROM e GROUP BY case_code),
c AS (
  SELECT o.location, j.md IS NOT NULL AS decided, coalesce(j.md, (SELECT sd FROM s)) - try_strptime(nullif(regexp_extract(o.date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS days
  FROM case_overviews o LEFT JOIN j USING (case_code)
  WHERE o.snapshot_date = (SELECT sd FROM s) AND (j.case_code IS NULL OR j.md IS NOT NULL)
),
d AS (SELECT location, days, count(*) AS n FROM c WHERE decided AND days >= 0 GROUP BY location, days),
r AS (
  SELECT d.location, d.days, d.n, (SELECT count(*) FROM c WHERE c.location IS NOT DISTINCT FROM d.location AND c.days >= d.days) AS at_risk
  FROM d
)
SELECT location, days::INTEGER AS days, at_risk, n AS decided,
  product(1 - n / at_risk) OVER (PARTITION BY location ORDER BY days ROWS UNBOUNDED PRECEDING) AS undecided_share
FROM r
