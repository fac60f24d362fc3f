-- Per case with judgments: any lien judgment whose decision is not vacated.
SELECT case_code,
       max(CASE WHEN coalesce(regexp_matches(case_type, '(?i)lien'), false)
                 AND NOT coalesce(regexp_matches(decision, '(?i)vacated'), false) THEN 1 ELSE 0 END) AS Judgment_Creates_Lien
FROM judgments WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
GROUP BY case_code
