-- Latest-snapshot file rows with no path, or whose path has no stored blob.
SELECT f.filing_year, f.id, f.case_code, f.url,
  CASE WHEN f.path IS NULL THEN 'no_path' ELSE 'no_blob' END AS reason
FROM files f
WHERE f.snapshot_date = (SELECT max(snapshot_date) FROM case_overviews)
  AND (f.path IS NULL OR NOT EXISTS (SELECT 1 FROM blobs b WHERE b.path = f.path))
