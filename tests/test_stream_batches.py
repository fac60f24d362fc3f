"""A stream takes many small files in one batch, and splits large deliveries, with the same result."""

from __future__ import annotations

import datetime as dt

from docketflow import schemas
from docketflow.streaming import crawl


def listing(code: str, date: str) -> str:
    """A made-up results page with one case."""
    row = f"<tr><td><a href='u'>{code}</a></td><td>A vs B</td><td><div>{date}</div></td></tr>"
    return "<html>" + "<table></table>" * 3 + f"<table>{row}</table></html>"


def test_filings_of_many_files_are_counted_in_few_batches(spark, scratch, monkeypatch):
    cases = [("A", "01/03/2022"), ("B", "01/15/2022"), ("C", "01/16/2022"), ("A", "01/03/2022"), ("D", "02/01/2022")]
    for i, (code, date) in enumerate(cases):
        row = (i, "listing", "u", "Lane", None, listing(code, date), dt.datetime(2022, 11, 21))
        page = spark.createDataFrame([row], schemas.table_schema("court_pages"))
        page.coalesce(1).write.mode("append").parquet(f"{scratch}/source")
    for size, batches in ((crawl.BATCH_BYTES, 1), (1, len(cases))):
        monkeypatch.setattr(crawl, "BATCH_BYTES", size)
        target = f"{scratch}/{size}/out"
        crawl.start_filings_by_window(spark, f"{scratch}/source", target, f"{scratch}/{size}/checkpoint").awaitTermination()
        counts = {r.window_start: r.cases for r in crawl.read_filings_by_window(spark, target).collect()}
        assert counts == {dt.date(2022, 1, 1): 2, dt.date(2022, 1, 16): 1, dt.date(2022, 1, 31): 1}
        stored = spark._jvm.org.apache.hadoop.fs.Path(target)
        files = stored.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(stored)
        assert sum(f.getPath().getName().startswith("batch_id=") for f in files) == batches
