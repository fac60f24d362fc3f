-- Per case in events or judgments: an FTA result, or a decision mentioning FTA or default.
WITH s AS (SELECT max(snapshot_date) AS d FROM case_overviews),
k AS (
  SELECT case_code, CASE WHEN coalesce(regexp_matches(result, '(?i)Failure to Appear|FTA'), false) THEN 1 ELSE 0 END AS f
  FROM case_events WHERE snapshot_date = (SELECT d FROM s)
  UNION ALL
  SELECT case_code, CASE WHEN coalesce(regexp_matches(decision, '(?i)FTA|default'), false) THEN 1 ELSE 0 END
  FROM judgments WHERE snapshot_date = (SELECT d FROM s)
)
SELECT case_code, max(f) AS "Default" FROM k GROUP BY case_code
