-- Latest party rows as the CSV read-back sees them: no spaces or tabs around text, empty or NA text as NULL.
WITH p AS (SELECT * FROM case_parties WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews))
SELECT id, case_code,
  nullif(nullif(trim(name, ' ' || chr(9)), ''), 'NA') AS name,
  nullif(nullif(trim(addr, ' ' || chr(9)), ''), 'NA') AS addr,
  nullif(nullif(trim(others, ' ' || chr(9)), ''), 'NA') AS others,
  nullif(nullif(trim(party_side, ' ' || chr(9)), ''), 'NA') AS party_side,
  nullif(nullif(trim(removed, ' ' || chr(9)), ''), 'NA') AS removed,
  filing_year
FROM p
