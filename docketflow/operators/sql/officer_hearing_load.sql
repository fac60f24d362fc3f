-- Hearings per trimmed officer and month, with FTA results.
WITH e AS (
  SELECT regexp_replace(officer, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS officer, result,
         try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS d
  FROM case_events WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND officer IS NOT NULL
)
SELECT officer, date_trunc('month', d)::DATE AS month, count(*)::BIGINT AS hearings,
       count(*) FILTER (WHERE coalesce(regexp_matches(result, '(?i)Failure to Appear|FTA'), false))::BIGINT AS fta
FROM e WHERE d IS NOT NULL GROUP BY ALL
