-- Per case: defendant names in (filing_year, id) order with repeats, and distinct addresses by first occurrence.
WITH p AS (
  SELECT * FROM case_parties
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND party_side = 'Defendant'
),
names AS (
  SELECT case_code, string_agg(coalesce(name, 'NA'), '; ' ORDER BY filing_year, id) AS defendant_names
  FROM p GROUP BY case_code
),
a0 AS (
  SELECT case_code, coalesce(addr, 'NA') AS v, filing_year, id,
         row_number() OVER (PARTITION BY case_code, coalesce(addr, 'NA') ORDER BY filing_year, id) AS rn
  FROM p
),
addrs AS (
  SELECT case_code, string_agg(v, '; ' ORDER BY filing_year, id) AS defendant_addr FROM a0 WHERE rn = 1 GROUP BY case_code
)
SELECT case_code, defendant_names, defendant_addr FROM names JOIN addrs USING (case_code)
