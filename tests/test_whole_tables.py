"""Nothing is lost or added: broken pages, late pages, missing types, long signatures, stored snapshots."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from docketflow import schemas
from docketflow.operators import documents as dc
from docketflow.operators import extract as ex
from docketflow.plans import jobs as jb
from docketflow.plans import reports as rp
from docketflow.sources import pages as pg
from docketflow.streaming import crawl


def listing(code: str, whole: bool = True) -> str:
    """A made-up results page with one case."""
    row = (
        f'<tr><td><a href="Case.aspx?{code}">{code}</a></td><td>A vs B</td><td><div>01/03/2022</div></td>'
        "<td><div>Landlord/Tenant - Residential</div><div>Open</div></td></tr>"
    )
    page = "<html><body>" + "<table></table>" * 3 + f"<table>{row}</table>"
    return page + "</body></html>" if whole else page


def pages(spark, rows):
    at = dt.datetime(2022, 11, 21, 12)
    data = [(i, kind, "u", "Lane", None, html, at + dt.timedelta(hours=hours)) for i, kind, html, hours in rows]
    return spark.createDataFrame(data, schemas.table_schema("court_pages"))


def test_truncated_pages_give_no_rows(spark):
    crawl_pages = pages(spark, [(1, "listing", listing("22LT0000001"), 0), (2, "listing", listing("22LT0000002", False), 0)])
    tables = jb.pages_to_tables(pg.parse_pages(crawl_pages))
    assert [r.case_code for r in tables["case_overviews"].collect()] == ["22LT0000001"]
    assert all(tables[t].count() == 0 for t in tables if t != "case_overviews")


def test_stream_keeps_late_pages_and_skips_truncated_ones(spark, scratch):
    source, target = f"{scratch}/source", f"{scratch}/out"
    rows = [
        (1, "listing", listing("22LT0000001"), 24),
        (2, "listing", listing("22LT0000002"), 0),
        (3, "listing", listing("22LT0000003", False), 24),
    ]
    for row in rows:
        pages(spark, [row]).write.mode("append").parquet(source)
        crawl.start_overview_ingest(spark, source, target, f"{scratch}/checkpoint").awaitTermination()
    found = crawl.read_overviews(spark, target).select("case_code").collect()
    assert sorted(r[0] for r in found) == ["22LT0000001", "22LT0000002"]


def test_folded_overview_log_equals_the_unfolded_one(spark, scratch):
    codes = ["22LT0000003", "22LT0000001", "22LT0000002", "22LT0000001", "22LT0000004"]
    for i, code in enumerate(codes):
        pages(spark, [(9 - i, "listing", listing(code), 0)]).write.mode("append").parquet(f"{scratch}/source")
        for every in (2, 100):
            folders = [f"{scratch}/out{every}", f"{scratch}/checkpoint{every}"]
            crawl.start_overview_ingest(spark, f"{scratch}/source", *folders, fold_every=every).awaitTermination()
    folded, plain = (sorted(map(str, crawl.read_overviews(spark, f"{scratch}/out{n}").collect())) for n in (2, 100))
    assert folded == plain and len(folded) == 4
    log = spark.read.parquet(f"{scratch}/out2")
    assert {r[0] for r in log.where("folded = 1").select("batch_id").distinct().collect()} >= {1, 3}


def test_filing_counts_in_every_overlapping_window(spark):
    dates = ["01/01/2022", "01/20/2022", "02/03/2022", "12/31/2021", "07/04/2022", "TBD", None]
    cases = spark.createDataFrame([("Lane", d) for d in dates], "location string, date string")
    days = [dt.datetime.strptime(d, "%m/%d/%Y").date() for d in dates if d and d != "TBD"]
    for step, length, per_year in ((15, 14, 25), (7, 30, 53), (10, 4, 37)):
        found = rp.filing_windows(cases, (2021, 2022), step, length, per_year).collect()
        assert len(found) == 2 * per_year
        for r in found:
            assert r.filings == sum(r.window_start <= d <= r.window_end for d in days)


def test_signature_of_any_length_wins_over_a_shorter_one(spark):
    head = bytes(range(40))
    blobs = spark.createDataFrame([("a", bytearray(head + b"x")), ("b", bytearray(head[:4])), ("c", None)], "path string, content binary")
    known = [("long", head.hex(), "d"), ("short", head[:2].hex(), "d")]
    signatures = spark.createDataFrame(known, "ext string, magic_hex string, description string")
    assert {r.path: r.ext for r in dc.tag_types(blobs, signatures).collect()} == {"a": "long", "b": "short", "c": None}


def test_complaint_links_pair_with_stored_files(spark):
    links = spark.createDataFrame([(7, "c", ["u1", "u2"])], "page_ord long, case_code string, file_urls array<string>")
    files = spark.createDataFrame([(1, "u2", "p2"), (2, "u2", None), (3, "u3", "p3")], "id long, url string, path string")
    rows = ex.explode_files(links, files).orderBy("file_id").collect()
    assert [tuple(r) for r in rows] == [(7, 2, "c", "u2", "p2", 1), (7, 2, "c", "u2", None, 2)]


def test_refetch_reads_only_detail_pages(spark, scratch):
    pages(spark, [(1, "detail", listing("22LT0000001"), 0)]).write.parquet(f"{scratch}/pages")
    seen = spark.createDataFrame([("22LT0000001", 1, 1, "u")], "case_code string, page_ord long, row_pos int, url string")
    found = ex.cases_to_refetch(seen, pg.read_pages(spark, f"{scratch}/pages"))
    plan = found._jdf.queryExecution().toString()
    assert "EqualTo(kind,detail)" in plan
    assert found.count() == 1
