-- Judgments per court, Sunday-start week and type since 2022.
WITH j AS (
  SELECT j.*, try_strptime(nullif(regexp_extract(j.date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS d, o.location FROM (SELECT * FROM judgments WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)) j
  LEFT JOIN (SELECT case_code, location FROM case_overviews WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)) o USING (case_code)
)
SELECT location, (d - CAST(dayofweek(d) AS INTEGER))::DATE AS week, case_type, count(*)::BIGINT AS n
FROM j WHERE d >= DATE '2022-01-01' GROUP BY ALL
