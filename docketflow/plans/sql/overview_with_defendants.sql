-- Overview columns with caption newlines as spaces, plus defendant names and addresses.
WITH p AS (SELECT * FROM case_parties WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND party_side = 'Defendant'),
names AS (SELECT case_code, string_agg(coalesce(name, 'NA'), '; ' ORDER BY filing_year, id) AS defendant_names FROM p GROUP BY case_code),
addrs AS (
  SELECT case_code, string_agg(v, '; ' ORDER BY filing_year, id) AS defendant_addr FROM (
    SELECT case_code, coalesce(addr, 'NA') AS v, filing_year, id,
           row_number() OVER (PARTITION BY case_code, coalesce(addr, 'NA') ORDER BY filing_year, id) AS rn FROM p
  ) WHERE rn = 1 GROUP BY case_code
),
o AS (SELECT * FROM case_overviews WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews))
SELECT coalesce(o.case_code, names.case_code) AS case_code, replace(o.style, chr(10), ' ') AS style, o.case_type, o.date,
  o.url, o.status, o.location, names.defendant_names, addrs.defendant_addr
FROM o FULL JOIN names ON o.case_code = names.case_code LEFT JOIN addrs ON addrs.case_code = names.case_code
