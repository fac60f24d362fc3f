-- Parsed filing date and open-ended moratorium flags per overview.
SELECT case_code, filing_year, location, d AS date,
  CAST(d >= DATE '2020-03-22' AS INTEGER) AS Oregon_Moratorium,
  CAST(d >= DATE '2020-03-17' AND location = 'Multnomah' AS INTEGER) AS Multnomah_Moratorium
FROM (
  SELECT *, try_strptime(nullif(regexp_extract(date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y')::DATE AS d
  FROM case_overviews WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
)
