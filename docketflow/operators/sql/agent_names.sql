-- Per case: agent names in (filing_year, id) order, repeats kept, NULL as NA.
SELECT case_code, string_agg(coalesce(name, 'NA'), '; ' ORDER BY filing_year, id) AS Agent_Name
FROM case_parties
WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND party_side = 'Agent'
GROUP BY case_code
