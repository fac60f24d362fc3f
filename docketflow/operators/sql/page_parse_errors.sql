-- Pages that are empty, lack a closing html tag, or (listings and details) have no table.
SELECT DISTINCT page_ord, kind, case_code,
  CASE WHEN trim(regexp_replace(html, '\s', '', 'g')) = '' THEN 'empty'
       WHEN strpos(lower(html), '</html>') = 0 THEN 'truncated'
       ELSE 'no_table' END AS reason
FROM court_pages
WHERE trim(regexp_replace(html, '\s', '', 'g')) = ''
   OR strpos(lower(html), '</html>') = 0
   OR (kind IN ('listing', 'detail') AND strpos(lower(html), '<table') = 0)
