-- Legacy flags: any judgment whose type is in the general, lien or dismissal label lists.
SELECT case_code,
  max(CASE WHEN case_type IN ('Judgment - General', 'Judgment - Corrected General', 'Amended Judgment - General',
    'Amended Judgment - Corrected General', 'Judgment - General Creates Lien', 'Judgment - Corrected General Creates Lien',
    'Amended Judgment - General Creates Lien') THEN 1 ELSE 0 END) AS Judgment_General,
  max(CASE WHEN case_type IN ('Judgment - General Creates Lien', 'Judgment - Supplemental Creates Lien',
    'Judgment - Limited Creates Lien', 'Judgment - General Dismissal Creates Lien', 'Judgment - Limited Dismissal Creates Lien',
    'Judgment - Corrected General Creates Lien', 'Judgment - Corrected Supplemental Creates Lien',
    'Amended Judgment - General Creates Lien', 'Amended Judgment - Supplemental Creates Lien',
    'Amended Judgment - Limited Creates Lien', 'Amended Judgment - Corrected General Creates Lien',
    'Amended Judgment - Corrected Limited Creates Lien', 'Amended Judgment - Corrected Supplemental Creates Lien')
    THEN 1 ELSE 0 END) AS Judgment_Creates_Lien,
  max(CASE WHEN case_type IN ('Judgment - General Dismissal', 'Judgment - Limited Dismissal',
    'Amended Judgment - General Dismissal') THEN 1 ELSE 0 END) AS Judgment_Dismissal
FROM judgments WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
GROUP BY case_code
