-- Per case: distinct represented Plaintiff parties and their distinct lawyers, ordered by party row then lawyer row.
WITH s AS (SELECT max(snapshot_date) AS d FROM case_overviews),
m AS (
  SELECT l.case_code, coalesce(l.party_name, 'NA') AS pn, coalesce(l.name, 'NA') AS ln,
         p.filing_year AS pfy, p.id AS pid, l.filing_year AS lfy, l.id AS lid
  FROM (SELECT * FROM lawyers WHERE snapshot_date = (SELECT d FROM s)) l
  JOIN (SELECT * FROM case_parties WHERE snapshot_date = (SELECT d FROM s)) p
    ON l.case_code = p.case_code AND l.party_name IS NOT DISTINCT FROM p.name
  WHERE p.party_side = 'Plaintiff'
),
pa AS (
  SELECT case_code, string_agg(pn, '; ' ORDER BY pfy, pid, lfy, lid) AS party FROM (
    SELECT *, row_number() OVER (PARTITION BY case_code, pn ORDER BY pfy, pid, lfy, lid) AS rn FROM m
  ) WHERE rn = 1 GROUP BY case_code
),
la AS (
  SELECT case_code, string_agg(ln, '; ' ORDER BY pfy, pid, lfy, lid) AS landlord_lawyer FROM (
    SELECT *, row_number() OVER (PARTITION BY case_code, ln ORDER BY pfy, pid, lfy, lid) AS rn FROM m
  ) WHERE rn = 1 GROUP BY case_code
)
SELECT case_code, party, landlord_lawyer FROM pa JOIN la USING (case_code)
