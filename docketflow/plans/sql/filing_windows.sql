-- Filings per court and 15-day window of 2020-2022, empty cells included.
WITH o AS (SELECT location, try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS d FROM case_overviews WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews) AND location IS NOT NULL),
w AS (
  SELECT y AS year, (make_date(y, 1, 1) + INTERVAL (15 * i) DAY)::DATE AS window_start,
         (make_date(y, 1, 1) + INTERVAL (15 * i + 14) DAY)::DATE AS window_end
  FROM range(2020, 2023) t(y), range(0, 25) u(i)
),
locs AS (SELECT DISTINCT location FROM o)
SELECT locs.location, w.year, w.window_start, w.window_end,
  (SELECT count(*) FROM o WHERE o.location = locs.location AND o.d BETWEEN w.window_start AND w.window_end)::BIGINT AS filings
FROM locs, w
