-- Per case with hearings: count, canceled, missed and the earliest parseable date.
SELECT case_code, count(*)::BIGINT AS hearings,
  count(*) FILTER (WHERE canceled = 'CANCELED')::BIGINT AS canceled,
  count(*) FILTER (WHERE coalesce(regexp_matches(result, '(?i)Failure to Appear|FTA'), false))::BIGINT AS missed,
  min(try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE) AS first_hearing
FROM case_events
WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND regexp_matches(title, '(?i)hearing')
GROUP BY case_code
