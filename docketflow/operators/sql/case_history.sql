-- Each case's listing with its longest runs of successive weeks without a change.
WITH w AS (SELECT sd, lead(sd) OVER (ORDER BY sd) AS next, row_number() OVER (ORDER BY sd) AS n
           FROM (SELECT DISTINCT snapshot_date AS sd FROM case_overviews)),
o AS (SELECT DISTINCT o.*, n, next FROM case_overviews o JOIN w ON sd = snapshot_date),
-- Equal rows of successive weeks share the difference of week and row number.
g AS (SELECT *, n - row_number() OVER (PARTITION BY filing_year, case_code, style, case_type, date, url, status, location ORDER BY n) AS run FROM o)
SELECT filing_year, case_code, min(snapshot_date) AS valid_from, nullif(max(coalesce(next, DATE '9999-01-01')), DATE '9999-01-01') AS valid_to,
       style, case_type, date, url, status, location
FROM g GROUP BY filing_year, case_code, style, case_type, date, url, status, location, run
