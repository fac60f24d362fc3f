-- Each lawyer row with every party row of its case whose name equals party_name (NULL matches NULL).
WITH s AS (SELECT max(snapshot_date) AS d FROM case_overviews)
SELECT l.id AS lawyer_id, p.id AS party_id, l.case_code, l.party_name, p.party_side, l.name AS lawyer_name, l.status
FROM (SELECT * FROM lawyers WHERE snapshot_date = (SELECT d FROM s)) l
LEFT JOIN (SELECT * FROM case_parties WHERE snapshot_date = (SELECT d FROM s)) p
  ON l.case_code = p.case_code AND l.party_name IS NOT DISTINCT FROM p.name
