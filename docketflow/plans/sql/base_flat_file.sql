-- The 17-column base flat file of the latest snapshot.
WITH o AS (
  SELECT case_code, style AS case_name, try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS d, status, location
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
    CAST((d BETWEEN DATE '2020-03-22' AND DATE '2021-06-30') AS INTEGER) AS Oregon_Moratorium,
    CAST(((d BETWEEN DATE '2020-03-17' AND DATE '2021-02-01') AND o.location = 'Multnomah') AS INTEGER) AS Multnomah_Moratorium,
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
)
SELECT case_code, case_name, date, Oregon_Moratorium, Multnomah_Moratorium, status, location, plaintiff_name, defendant_names, defendant_addr, Agent_Name, tenant_lawyer, landlord_lawyer, landlord_has_lawyer, tenant_has_lawyer, month, zip FROM base
