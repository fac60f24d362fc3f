-- Per court: cases since 2022 that reach each step of an eviction, and the median days between steps.
WITH s AS (SELECT max(snapshot_date) AS sd FROM case_overviews),
e AS (
  SELECT case_code, case_type, try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS date
  FROM judgments
  WHERE snapshot_date = (SELECT sd FROM s)
    AND NOT coalesce(regexp_matches(case_type, '(?i)supplemental'), false)
    AND NOT coalesce(regexp_matches(decision, '(?i)vacated|set aside|set-aside'), false)
),
v AS (
  SELECT case_code, title, try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS date FROM case_events
  WHERE snapshot_date = (SELECT sd FROM s) AND coalesce(canceled, '') <> 'CANCELED' AND coalesce(status, '') <> 'CANCELED'
),
c AS (
  SELECT row_number() OVER () AS k, case_code, location, try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS filed
  FROM case_overviews WHERE snapshot_date = (SELECT sd FROM s)
),
a AS (
  SELECT c.*, (SELECT min(date) FROM v WHERE v.case_code = c.case_code AND v.date >= c.filed AND v.date <= (SELECT sd FROM s)
    AND title IN ('Hearing - Landlord/Tenant', 'Hearing - Initial Appearance', 'Hearing', 'Appearance')) AS appearance
  FROM c WHERE filed >= DATE '2022-01-01'
),
b AS (
  SELECT a.*, (SELECT min(date) FROM e WHERE e.case_code = a.case_code AND e.date >= a.appearance
    AND case_type IN ('Judgment - General', 'Judgment - General Creates Lien', 'Judgment - Corrected General',
      'Judgment - Corrected General Creates Lien', 'Amended Judgment - General', 'Amended Judgment - General Creates Lien')) AS eviction
  FROM a
),
d AS (
  SELECT b.*, (SELECT min(date) FROM v WHERE v.case_code = b.case_code AND v.date >= b.eviction AND v.date <= (SELECT sd FROM s)
    AND regexp_matches(title, '(?i)writ')) AS writ
  FROM b
)
SELECT location, count(*) AS filings, count(appearance) AS appearances, count(eviction) AS evictions, count(writ) AS writs,
  quantile_cont((appearance - filed)::DOUBLE, 0.5) AS days_to_appearance,
  quantile_cont((eviction - appearance)::DOUBLE, 0.5) AS days_to_eviction,
  quantile_cont((writ - eviction)::DOUBLE, 0.5) AS days_to_writ
FROM d GROUP BY location
