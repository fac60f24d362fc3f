-- Filings and outcome counts per court since 2022.
WITH flat AS (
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
  ),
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
  r AS (SELECT * FROM base),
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
  ),
  ev AS (
    SELECT case_code,
      max(CASE WHEN title IN ('Hearing - Landlord/Tenant', 'Hearing - Initial Appearance', 'Hearing', 'Appearance')
        AND try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE < DATE '2022-09-09' THEN 1 ELSE 0 END) AS fa,
      max(CASE WHEN coalesce(regexp_matches(title, '(?i)writ'), false) THEN 1 ELSE 0 END) AS writ,
      max(CASE WHEN title IN ('Affidavit/Declaration - Non-Compliance', 'Agreement', 'Agreement - Mediation',
        'Hearing - Mediation', 'Hearing - Non Compliance', 'Notice - Non-Compliance', 'Order - Stipulated') THEN 1 ELSE 0 END) AS sa_e,
      max(CASE WHEN coalesce(regexp_matches(result, '(?i)Failure to Appear|FTA'), false) THEN 1 ELSE 0 END) AS def_e
    FROM case_events WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) GROUP BY case_code
  )
  SELECT oc.case_code, oc.case_name, oc.date, oc.Oregon_Moratorium, oc.Multnomah_Moratorium, oc.status, oc.location, oc.plaintiff_name, oc.defendant_names, oc.defendant_addr, oc.Agent_Name, oc.tenant_lawyer, oc.landlord_lawyer, oc.landlord_has_lawyer, oc.tenant_has_lawyer, oc.month, oc.zip,
    oc.judgment, oc.Judgment_General, oc.Judgment_Dismissal, oc.Judgment_Creates_Lien,
    coalesce(ev.fa, 0) AS FA, greatest(coalesce(ev.sa_e, 0), coalesce(lien.sa_j, 0)) AS SA, coalesce(ev.writ, 0) AS writ,
    greatest(coalesce(ev.def_e, 0), coalesce(lien.def_j, 0)) AS "Default",
    CAST(oc.status = 'Open' AS INTEGER) AS OPEN, oc.PENDING,
    CAST(oc.status = 'Closed' AND oc.PENDING = 0 AS INTEGER) AS CLOSED,
    CASE WHEN oc.Agent_Name IS NULL THEN 0 ELSE 1 END AS AGENT,
    CASE WHEN oc.defendant_names IS NULL THEN NULL ELSE coalesce(regexp_split_to_array(oc.defendant_names, ', |; ')[1], '') END AS head_last_name,
    CASE WHEN oc.defendant_names IS NULL THEN NULL ELSE coalesce(regexp_split_to_array(oc.defendant_names, ', |; ')[2], '') END AS head_first_name,
    CASE WHEN oc.defendant_names IS NULL THEN NULL
         WHEN len(regexp_split_to_array(oc.defendant_names, ', |; ')) < 3 THEN ''
         ELSE regexp_replace(oc.defendant_names, '^(.*?)(, |; )(.*?)(, |; )', '') END AS other_party
  FROM oc LEFT JOIN ev ON ev.case_code = oc.case_code LEFT JOIN lien ON lien.case_code = oc.case_code
),
f AS (SELECT * FROM flat WHERE date >= DATE '2022-01-01'),
per AS (
  SELECT location, count(*)::BIGINT AS Filings,
    count(*) FILTER (WHERE Judgment_Dismissal = 1)::BIGINT AS Dismissals,
    count(*) FILTER (WHERE Judgment_General = 1)::BIGINT AS "Judgments to Evict",
    CASE WHEN count(*) = count(OPEN) THEN count(*) FILTER (WHERE OPEN = 1) END::BIGINT AS "Open Cases",
    count(*) FILTER (WHERE landlord_has_lawyer = 1)::BIGINT AS "Landlord has Lawyer",
    count(*) FILTER (WHERE tenant_has_lawyer = 1)::BIGINT AS "Tenant has Lawyer",
    0 AS is_total
  FROM f GROUP BY location
)
SELECT location, Filings, Dismissals, "Judgments to Evict", "Open Cases", "Landlord has Lawyer", "Tenant has Lawyer" FROM per
