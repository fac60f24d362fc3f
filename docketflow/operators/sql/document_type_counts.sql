-- Documents and total bytes per detected type.
WITH m AS (
  SELECT b.path, s.ext, length(s.magic_hex) AS n
  FROM blobs b JOIN file_signatures s ON starts_with(upper(hex(b.content)), upper(s.magic_hex))
),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY n DESC, ext) AS rn FROM m),
t AS (SELECT b.path, r.ext, octet_length(b.content) AS bytes FROM blobs b LEFT JOIN r ON r.path = b.path AND r.rn = 1)
SELECT ext, count(*)::BIGINT AS documents, sum(bytes)::BIGINT AS total_bytes FROM t GROUP BY ext
