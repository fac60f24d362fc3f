-- For every case ever seen, its rows from the latest snapshot that holds it.
SELECT o.* FROM case_overviews o
JOIN (SELECT case_code, max(snapshot_date) AS sd FROM case_overviews GROUP BY case_code) m
  ON o.case_code = m.case_code AND o.snapshot_date = m.sd
