"""Court dates, lawyer caseloads, search coverage, heading gap and the run from crawl to flat file.

Cases, names and addresses are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docketflow import entrypoints as ep
from docketflow.operators import extract as ex
from docketflow.plans import jobs, reports as rp
from docketflow.sources import pages as pg
from docketflow.sources import tables as tb

from .test_pages import PAGES

JUDGE = "Becker, Tomas"


def test_upcoming_court_dates(spark):
    events = spark.createDataFrame(
        [
            ("A", "11/16/2022", "8:15 AM", "Hearing", JUDGE, None, None),
            ("A", "11/16/2022", "8:15 AM", "Hearing", JUDGE, None, None),  # the docket was stored twice
            ("A", " 11/20/2022 moved", "9:00 AM) (Judicial Officer: X", "Trial", None, None, "Set"),
            ("A", "11/15/2022", "8:15 AM", "Past", JUDGE, None, None),
            ("A", "11/21/2022", "8:15 AM", "Canceled", JUDGE, "CANCELED", None),
            ("A", "11/21/2022", "8:15 AM", "Canceled by status", JUDGE, None, "CANCELED"),
            ("A", "11/21/2022", None, "No hour", JUDGE, None, None),
            ("A", None, "8:15 AM", "No date", JUDGE, None, None),
            ("B", "1/2/2023", "1:00 PM", None, None, None, None),  # not in the flat file
        ],
        "case_code STRING, date STRING, time STRING, title STRING, officer STRING, canceled STRING, status STRING",
    )
    base = spark.createDataFrame(
        [("A", "Lane", "Doe, Jan", "1 Elm St", 1)],
        "case_code STRING, location STRING, defendant_names STRING, defendant_addr STRING, tenant_has_lawyer INT",
    )
    rows = rp.upcoming_court_dates(events, base, dt.date(2022, 11, 16)).collect()
    got = {(r.case_code, r.court_date, r.time, r.title, r.location, r.tenant_has_lawyer) for r in rows}
    assert len(rows) == 3
    assert got == {
        ("A", dt.date(2022, 11, 16), "8:15 AM", "Hearing", "Lane", 1),
        ("A", dt.date(2022, 11, 20), "9:00 AM", "Trial", "Lane", 1),
        ("B", dt.date(2023, 1, 2), "1:00 PM", None, None, None),
    }


def test_lawyer_caseloads(spark):
    new, old = dt.date(2022, 3, 1), dt.date(2021, 3, 1)
    flat = spark.createDataFrame(
        [("A", new, "Lane", 1), ("B", new, "Linn", 0), ("C", new, None, 1), ("D", old, "Lane", 1)],
        "case_code STRING, date DATE, location STRING, Judgment_General INT",
    )
    parties = spark.createDataFrame(
        [(i, c, n, side, 2022) for i, (c, n, side) in enumerate([
            ("A", "Acme", "Plaintiff"), ("A", "Birch", "Plaintiff"), ("B", "Acme", "Plaintiff"),
            ("C", "Acme", "Plaintiff"), ("D", "Acme", "Plaintiff"), ("A", "Doe", "Defendant"), ("B", "Mgmt", "Agent"),
        ])],
        "id LONG, case_code STRING, name STRING, party_side STRING, filing_year INT",
    )
    lawyers = spark.createDataFrame(
        [(i, c, party, n, None, 2022) for i, (c, party, n) in enumerate([
            ("A", "Acme", "Kim"), ("A", "Birch", "Kim"), ("A", "Acme", "Kim"), ("B", "Acme", "Kim"),
            ("C", "Acme", "Kim"), ("D", "Acme", "Kim"), ("A", "Doe", "Kim"), ("A", "Doe", None),
            ("B", "Mgmt", "Ray"), ("B", "Nobody", "Ray"),
        ])],
        "id LONG, case_code STRING, party_name STRING, name STRING, status STRING, filing_year INT",
    )
    got = sorted(map(tuple, rp.lawyer_caseloads(flat, parties, lawyers).collect()))
    assert got == [("Kim", "Defendant", 1, 1, 1), ("Kim", "Plaintiff", 3, 2, 2)]


def test_monthly_search_coverage(spark):
    ddl = "case_code STRING, location STRING, date STRING"
    stored = [("A", "Lane", "1/31/2022"), ("B", "Lane", "01/01/2022"), ("C", "Linn", None), ("D", None, "1/5/2022")]
    crawled = [("A", "Linn", "2/28/2022 late"), ("E", "Lane", "1/7/2022"), ("F", "Lane", "1/7/2019")]
    out = rp.monthly_search_coverage(spark.createDataFrame(stored, ddl), spark.createDataFrame(crawled, ddl), [2022])
    rows = {(r.location, r.window_start.month): tuple(r)[2:] for r in out.collect()}
    assert len(rows) == 24
    assert rows["Lane", 1] == (dt.date(2022, 1, 31), 2, 1, 1, 1)
    assert rows["Linn", 2] == (dt.date(2022, 2, 28), 0, 1, 0, 0)
    assert all(r[1:] == (0, 0, 0, 0) for k, r in rows.items() if k not in {("Lane", 1), ("Linn", 2)})


def test_judgment_heading_gap(spark):
    from docketflow import schemas

    parsed = ex.distinct_pages(pg.parse_pages(spark.createDataFrame(PAGES, schemas.COURT_PAGES)))
    got = sorted(map(tuple, ex.judgment_heading_gap(parsed).collect()))
    assert got == [
        ("Lane", "Judgment - General", 1, 0),  # its heading stands inside a link
        ("Lane", "Judgment - General Dismissal", 1, 1),
        ("Lane", "Judgment - Money Award", 1, 1),
    ]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_crawl_to_flat_file(spark, request, folder, scratch):
    root = request.getfixturevalue(folder)
    pages = pg.read_pages(spark, tb.table_path(root, "court_pages"))
    flat = jobs.crawl_to_flat_file(spark, root, pages, scratch)
    listed = {r.case_code: r.status for r in ep.ingest_court_pages(spark, root).collect()}
    on_pages = set(listed) | {r[0] for r in pages.select("case_code").distinct().collect()}
    stored = {r.case_code: r for r in ep.flat_file(spark, root).collect()}
    got = {r.case_code: r for r in flat.collect()}
    assert set(stored) | set(listed) <= set(got)
    assert all(got[c].status == status for c, status in listed.items())
    carried = set(stored) - on_pages
    assert carried and all(got[c] == stored[c] for c in carried)
    written = {p.parent.name for p in Path(scratch).glob("*/*/*/_SUCCESS")}
    assert {"flat_file", "case_events", "county_summary", "weekly_judgments"} <= written


def test_crawl_without_pages_keeps_the_stored_cases(spark, odd, scratch):
    pages = pg.read_pages(spark, tb.table_path(odd, "court_pages")).where(F.lit(False))
    flat = jobs.crawl_to_flat_file(spark, odd, pages, scratch)
    assert flat.count() == ep.flat_file(spark, odd).count()
