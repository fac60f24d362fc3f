-- Per blob, the longest signature whose bytes prefix the content (smallest ext on ties).
WITH m AS (
  SELECT b.path, s.ext, s.magic_hex, length(s.magic_hex) AS n
  FROM blobs b JOIN file_signatures s ON starts_with(upper(hex(b.content)), upper(s.magic_hex))
),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY n DESC, ext) AS rn FROM m)
SELECT b.path, r.ext, r.magic_hex FROM blobs b LEFT JOIN r ON r.path = b.path AND r.rn = 1
