-- Final-judgment label, outcome flags and status flags per flat-file case.
WITH o AS (SELECT case_code, status FROM case_overviews WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)),
pc AS (SELECT DISTINCT case_code FROM case_parties WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND party_side IN ('Defendant', 'Agent', 'Plaintiff')),
e AS (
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
r AS (SELECT coalesce(o.case_code, pc.case_code) AS case_code, o.status FROM o FULL JOIN pc ON o.case_code = pc.case_code),
oc AS (
  SELECT x.*, CASE WHEN Judgment_General = 0 AND Judgment_Dismissal = 0 AND Judgment_Creates_Lien = 0
       AND coalesce(regexp_matches(status, 'Appeal|Arbitration|Reinstated|Stayed|Closed'), false) THEN 1 ELSE 0 END AS PENDING
  FROM (
    SELECT r.*, lbl.judgment,
      CASE WHEN lbl.judgment IN ('Judgment - General', 'Judgment - General Creates Lien', 'Judgment - Corrected General',
        'Judgment - Corrected General Creates Lien', 'Amended Judgment - General', 'Amended Judgment - General Creates Lien')
        THEN 1 ELSE 0 END AS Judgment_General,
      CASE WHEN strpos(lbl.judgment, 'Dismissal') > 0 THEN 1 ELSE 0 END AS Judgment_Dismissal,
      coalesce(lien.lien, 0) AS Judgment_Creates_Lien
    FROM r
    LEFT JOIN fin ON fin.case_code = r.case_code
    LEFT JOIN lien ON lien.case_code = r.case_code
    CROSS JOIN LATERAL (SELECT CASE WHEN fin.final_text IS NULL THEN 'No Judgment'
      WHEN strpos(fin.final_text, ';') > 0 THEN 'MULTIPLE' ELSE fin.final_text END AS judgment) lbl
  ) x
)
SELECT case_code, status, judgment, Judgment_General, Judgment_Dismissal, Judgment_Creates_Lien,
  CAST(status = 'Open' AS INTEGER) AS OPEN, PENDING, CAST(status = 'Closed' AND PENDING = 0 AS INTEGER) AS CLOSED
FROM oc
