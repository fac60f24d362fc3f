-- Per case in events or judgments: a stipulation or non-compliance title, or a decision mentioning 'stip'.
WITH s AS (SELECT max(snapshot_date) AS d FROM case_overviews),
k AS (
  SELECT case_code, CASE WHEN title IN ('Affidavit/Declaration - Non-Compliance', 'Agreement', 'Agreement - Mediation',
    'Hearing - Mediation', 'Hearing - Non Compliance', 'Notice - Non-Compliance', 'Order - Stipulated') THEN 1 ELSE 0 END AS f
  FROM case_events WHERE snapshot_date = (SELECT d FROM s)
  UNION ALL
  SELECT case_code, CASE WHEN coalesce(regexp_matches(decision, '(?i)stip'), false) THEN 1 ELSE 0 END
  FROM judgments WHERE snapshot_date = (SELECT d FROM s)
)
SELECT case_code, max(f) AS SA FROM k GROUP BY case_code
