-- The 24-column legacy flat file over the stacked filing years of the latest snapshot.
WITH o AS (
  SELECT case_code, replace(style, chr(10), ' ') AS case_name, try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS d, status, location
  FROM case_overviews WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
),
p AS (SELECT * FROM case_parties WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND party_side IN ('Defendant', 'Agent', 'Plaintiff')),
lw AS (SELECT * FROM lawyers WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)),
names AS (
  SELECT case_code,
    string_agg(coalesce(name, 'NA'), '; ' ORDER BY filing_year, id) FILTER (WHERE party_side = 'Defendant') AS defendant_names,
    string_agg(coalesce(name, 'NA'), '; ' ORDER BY filing_year, id) FILTER (WHERE party_side = 'Agent') AS Agent_Name,
    string_agg(coalesce(name, 'NA'), '; ' ORDER BY filing_year, id) FILTER (WHERE party_side = 'Plaintiff') AS plaintiff_name
  FROM p GROUP BY case_code
),
addrs AS (
  SELECT case_code, string_agg(v, '; ' ORDER BY filing_year, id) AS defendant_addr FROM (
    SELECT case_code, coalesce(addr, 'NA') AS v, filing_year, id,
           row_number() OVER (PARTITION BY case_code, coalesce(addr, 'NA') ORDER BY filing_year, id) AS rn
    FROM p WHERE party_side = 'Defendant'
  ) WHERE rn = 1 GROUP BY case_code
),
m AS (
  SELECT l.case_code, p2.party_side, coalesce(l.name, 'NA') AS ln, p2.filing_year AS pfy, p2.id AS pid, l.filing_year AS lfy, l.id AS lid
  FROM lw l JOIN (SELECT * FROM case_parties WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)) p2
    ON l.case_code = p2.case_code AND l.party_name IS NOT DISTINCT FROM p2.name
  WHERE p2.party_side IN ('Defendant', 'Plaintiff')
),
lawy AS (
  SELECT case_code,
    string_agg(ln, '; ' ORDER BY pfy, pid, lfy, lid) FILTER (WHERE party_side = 'Defendant') AS tenant_lawyer,
    string_agg(ln, '; ' ORDER BY pfy, pid, lfy, lid) FILTER (WHERE party_side = 'Plaintiff') AS landlord_lawyer
  FROM (SELECT *, row_number() OVER (PARTITION BY case_code, party_side, ln ORDER BY pfy, pid, lfy, lid) AS rn FROM m)
  WHERE rn = 1 GROUP BY case_code
),
base AS (
  SELECT coalesce(o.case_code, names.case_code) AS case_code, o.case_name, o.d AS date,
    CAST((d >= DATE '2020-03-22') AS INTEGER) AS Oregon_Moratorium,
    CAST(((d >= DATE '2020-03-17') AND o.location = 'Multnomah') AS INTEGER) AS Multnomah_Moratorium,
    o.status, o.location, names.plaintiff_name, names.defendant_names, addrs.defendant_addr, names.Agent_Name,
    lawy.tenant_lawyer, lawy.landlord_lawyer,
    CASE WHEN lawy.landlord_lawyer IS NULL THEN 0 ELSE 1 END AS landlord_has_lawyer,
    CASE WHEN lawy.tenant_lawyer IS NULL THEN 0 ELSE 1 END AS tenant_has_lawyer,
    date_trunc('month', o.d)::DATE AS month,
    CASE WHEN addrs.defendant_addr IS NULL THEN NULL
         WHEN strpos(addrs.defendant_addr, ' ') = 0 THEN addrs.defendant_addr
         ELSE regexp_extract(addrs.defendant_addr, '[^ ]*$') END AS zip
  FROM o FULL JOIN names ON o.case_code = names.case_code
  LEFT JOIN addrs ON addrs.case_code = coalesce(o.case_code, names.case_code)
  LEFT JOIN lawy ON lawy.case_code = coalesce(o.case_code, names.case_code)
),
jf AS (
  SELECT case_code,
  max(CASE WHEN case_type IN ('Judgment - General', 'Judgment - Corrected General', 'Amended Judgment - General',
    'Amended Judgment - Corrected General', 'Judgment - General Creates Lien', 'Judgment - Corrected General Creates Lien',
    'Amended Judgment - General Creates Lien') THEN 1 ELSE 0 END) AS Judgment_General,
  max(CASE WHEN case_type IN ('Judgment - General Creates Lien', 'Judgment - Supplemental Creates Lien',
    'Judgment - Limited Creates Lien', 'Judgment - General Dismissal Creates Lien', 'Judgment - Limited Dismissal Creates Lien',
    'Judgment - Corrected General Creates Lien', 'Judgment - Corrected Supplemental Creates Lien',
    'Amended Judgment - General Creates Lien', 'Amended Judgment - Supplemental Creates Lien',
    'Amended Judgment - Limited Creates Lien', 'Amended Judgment - Corrected General Creates Lien',
    'Amended Judgment - Corrected Limited Creates Lien', 'Amended Judgment - Corrected Supplemental Creates Lien')
    THEN 1 ELSE 0 END) AS Judgment_Creates_Lien,
  max(CASE WHEN case_type IN ('Judgment - General Dismissal', 'Judgment - Limited Dismissal',
    'Amended Judgment - General Dismissal') THEN 1 ELSE 0 END) AS Judgment_Dismissal
  FROM judgments WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) GROUP BY case_code
),
ev AS (SELECT * FROM case_events WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)),
fta AS (SELECT DISTINCT case_code FROM ev WHERE result IN ('FTA - Default', 'Failure to Appear')),
ftad AS (SELECT DISTINCT case_code FROM ev WHERE result = 'FTA - Default'),
ftaf AS (
  SELECT case_code FROM (
    SELECT *, row_number() OVER (PARTITION BY case_code ORDER BY filing_year, id) AS rn FROM ev WHERE regexp_matches(title, '(?i)hearing')
  ) WHERE rn = 1 AND coalesce(regexp_matches(result, '(?i)Failure to Appear|FTA'), false)
),
k AS (SELECT case_code FROM base UNION SELECT case_code FROM jf UNION SELECT case_code FROM fta UNION SELECT case_code FROM ftaf)
SELECT k.case_code, b.case_name, b.date, b.Oregon_Moratorium, b.Multnomah_Moratorium, b.status, b.location,
  b.plaintiff_name, b.defendant_names, b.defendant_addr, b.Agent_Name, jf.Judgment_General, jf.Judgment_Creates_Lien,
  jf.Judgment_Dismissal, b.tenant_lawyer, b.landlord_lawyer,
  CASE WHEN fta.case_code IS NULL THEN 0 ELSE 1 END AS FTA,
  CASE WHEN ftad.case_code IS NULL THEN 0 ELSE 1 END AS FTADefault,
  CASE WHEN ftaf.case_code IS NULL THEN 0 ELSE 1 END AS FTAFirst,
  coalesce(b.landlord_has_lawyer, 0) AS landlord_has_lawyer, coalesce(b.tenant_has_lawyer, 0) AS tenant_has_lawyer,
  CAST(jf.Judgment_General = 1 AND ftaf.case_code IS NOT NULL AS INTEGER) AS FTAFirstXJudgmentGeneral,
  b.month, b.zip
FROM k LEFT JOIN base b ON b.case_code = k.case_code LEFT JOIN jf ON jf.case_code = k.case_code
LEFT JOIN fta ON fta.case_code = k.case_code LEFT JOIN ftad ON ftad.case_code = k.case_code
LEFT JOIN ftaf ON ftaf.case_code = k.case_code
