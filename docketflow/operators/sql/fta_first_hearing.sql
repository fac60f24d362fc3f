-- First hearing per case in (filing_year, id) order, flagged on an FTA result.
SELECT case_code, title, result,
       CASE WHEN coalesce(regexp_matches(result, '(?i)Failure to Appear|FTA'), false) THEN 1 ELSE 0 END AS FTAFirst
FROM (
  SELECT *, row_number() OVER (PARTITION BY case_code ORDER BY filing_year, id) AS rn FROM case_events
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND regexp_matches(title, '(?i)hearing')
) WHERE rn = 1
