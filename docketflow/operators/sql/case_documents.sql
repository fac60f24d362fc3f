-- Latest-snapshot files with a stored blob, named case_code/base name of the path.
SELECT f.filing_year, f.id, f.case_code, regexp_extract(f.path, '[^/]*$') AS doc_name,
  f.case_code || '/' || regexp_extract(f.path, '[^/]*$') AS target, b.content
FROM files f JOIN blobs b ON b.path = f.path
WHERE f.snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
