-- Previous-snapshot overviews as read back from CSV: no spaces or tabs around text, empty or NA as NULL.
WITH d AS (SELECT DISTINCT snapshot_date AS sd FROM case_overviews),
cur AS (SELECT max(sd) AS sd FROM d),
prev AS (SELECT max(sd) AS sd FROM d WHERE sd < (SELECT sd FROM cur)),
o AS (SELECT * FROM case_overviews WHERE snapshot_date = (SELECT sd FROM prev))
SELECT
  nullif(nullif(trim(case_code, ' ' || chr(9)), ''), 'NA') AS case_code,
  nullif(nullif(trim(style, ' ' || chr(9)), ''), 'NA') AS style,
  nullif(nullif(trim(case_type, ' ' || chr(9)), ''), 'NA') AS case_type,
  nullif(nullif(trim(date, ' ' || chr(9)), ''), 'NA') AS date,
  nullif(nullif(trim(url, ' ' || chr(9)), ''), 'NA') AS url,
  nullif(nullif(trim(status, ' ' || chr(9)), ''), 'NA') AS status,
  nullif(nullif(trim(location, ' ' || chr(9)), ''), 'NA') AS location,
  filing_year
FROM o
