"""Extraction from hand-written court pages, including malformed ones.

All pages, names and addresses here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from docketflow.operators import extract as ex
from docketflow.plans import jobs
from docketflow.sources import pages as pg

LISTING = """<html><body><table><tr><td>Search</td></tr></table><table><tr><td>x</td></tr></table>
<table><tr><td>Location: Lane</td></tr></table><table>
<tr><th>Case Number</th><th>Style</th><th>Filed</th><th>Type</th></tr>
<tr><td><a href='CaseDetail.aspx?CaseID=1'>22LT0000001</a></td><td>Acme LLC
vs
Doe, Jan</td><td><div>01/05/2022</div><div>Lane</div></td><td><div>Landlord/Tenant - Residential</div><div>Open</div></td></tr>
<tr><td><a href='CaseDetail.aspx?CaseID=2'>22LT0000002</a></td><td>Birch LP vs Roe</td><td><div>1/6/2022 09:00 AM</div></td><td><div>Small Claims</div><div>Closed</div></td></tr>
<tr><td><a href='CaseDetail.aspx?CaseID=1b'>22LT0000001</a></td><td>Repeat listing</td><td><div>01/05/2022</div></td><td><div>Landlord/Tenant - Residential</div><div>Open</div></td></tr>
</table></body></html>"""

DETAIL = """<html><head><title>Register</title></head><body>
<table><tr><td>Skip</td></tr></table><table><tr><td>Location</td></tr></table>
<table><tr><th>Case No. 22LT0000001</th></tr></table>
<table><caption><div>Related Case Information</div></caption><tr><td>22LT0000009 (Related)</td></tr></table>
<table><tr><th colspan='4'>PARTY INFORMATION</th></tr>
<tr><th>Plaintiff</th><th>Acme LLC</th><td></td><td></td><td><b>pat o'brien-smith</b> <i>Retained</i><table><tr><td>x</td></tr></table>lee kim<table><tr><td>y</td></tr></table><s>max ray</s><b><s>ann old</s></b> <i><s>Withdrawn</s></i></td></tr>
<tr><td></td></tr>
<tr><th>Defendant</th><th>Doe, Jan</th><td></td><td></td><td></td></tr>
<tr><td>1 Elm St Portland<br>OR&nbsp;97201<nobr>Removed: 02/01/2022</nobr><nobr>Et Al</nobr></td></tr>
<tr><th>Agent</th><th>Example Mgmt</th><td></td><td></td><td></td></tr>
<tr><td></td></tr>
</table><table><tr><th colspan='4'>DISPOSITIONS</th></tr>
<tr><th>03/06/2022</th><td></td><td></td><td><a href='#j'><b>Judgment - General</b></a><div><table><tr><td><nonobr><table><tr><td><nobr>Doe, Jan</nobr></td><td>Stipulated</td></tr></table></nonobr></td></tr></table></div></td></tr>
<tr><th>03/07/2022</th><td></td><td></td><td><b>Judgment - General Dismissal</b><div><table><tr><td>Comment: moved out</td></tr></table></div></td></tr>
<tr><th>03/08/2022</th><td></td><td></td><td><b>Judgment - Money Award</b><div><table><tr><th>x</th></tr></table><table><tr><td>Monetary Award $10</td></tr></table></div></td></tr>
<tr><th>03/09/2022</th><td></td><td></td><td><b>Notice - Hearing</b><div>on the Judgment - General</div></td></tr>
<tr><th>OTHER EVENTS AND HEARINGS</th></tr>
<tr><th>01/05/2022</th><td></td><td></td><td><b><a href='Doc.aspx?ID=7'>Complaint</a></b><div>Created: 01/04/2022 9:27 PM</div></td></tr>
<tr><th>01/20/2022</th><td></td><td></td><td><a href='#e'><b>Hearing - Landlord/Tenant</b></a> (8:15 AM) (Judicial Officer:&nbsp;Becker, Tomas)<div>Created: 01/10/2022 1:00 PM</div><div><i>Held</i></div><table><tr><th><i>Held</i></th></tr></table>Result: FTA - Default</td></tr>
<tr><th>01/25/2022</th><td></td><td></td><td><b>Hearing - Mediation</b> (11:45 AM)
(Judicial Officer: Aldana, Rosa)<div>Created: 01/21/2022 1:24 PM</div><div><i>CANCELED</i></div><i>CANCELED</i></td></tr>
<tr><th>02/09/2022</th><td></td><td></td><td><b><a href='Doc.aspx?ID=8'>Writ - Execution</a></b><div><table><tr><th>Signed:</th><td>02/09/2022</td></tr></table></div><div>Created: 02/06/2022 11:28 PM</div></td></tr>
<tr><th>02/10/2022</th><td></td><td></td><td><b>Notice</b><div><table><tr><th>Issued:</th><td>02/10/2022</td></tr></table></div></td></tr>
</table></body></html>"""

DOCS = """<html><body><table><tr><td><a href='D.aspx?d=0'>Complaint</a></td></tr>
<tr><td><a href='D.aspx?d=1'>complaint copy</a></td></tr><tr><td><a href='D.aspx?d=2'>Complaint - Amended</a></td></tr></table></body></html>"""

PAGES = [
    (1, "listing", "Search.aspx?p=1", "Lane", None, LISTING, dt.datetime(2022, 11, 21, 6, 0)),
    (2, "detail", "CaseDetail.aspx?CaseID=1", "Lane", "22LT0000001", DETAIL, dt.datetime(2022, 11, 21, 6, 1)),
    (3, "documents", "CaseDocuments.aspx?Case=1", "Lane", "22LT0000001", DOCS, dt.datetime(2022, 11, 21, 6, 2)),
    (4, "detail", "CaseDetail.aspx?CaseID=2", "Lane", "22LT0000002", "<html><body><table><tr><th>Def",
     dt.datetime(2022, 11, 21, 6, 3)),
    (5, "detail", "CaseDetail.aspx?CaseID=3", "Lane", "22LT0000003", "   ", dt.datetime(2022, 11, 21, 6, 4)),
    (6, "listing", "Search.aspx?p=2", "Lane", None, "<html><body><p>no results</p></body></html>",
     dt.datetime(2022, 11, 21, 6, 5)),
    (2, "detail", "CaseDetail.aspx?CaseID=1", "Lane", "22LT0000001", DETAIL, dt.datetime(2022, 11, 21, 6, 1)),
]


@pytest.fixture(scope="module")
def pages(spark):
    from docketflow import schemas

    return spark.createDataFrame(PAGES, schemas.COURT_PAGES)


@pytest.fixture(scope="module")
def parsed(pages):
    return ex.distinct_pages(pg.parse_pages(pages)).cache()


def test_overviews(parsed):
    rows = ex.extract_case_overviews(parsed).orderBy("row_pos").collect()
    assert [(r.row_pos, r.case_code, r.case_type, r.status, r.date) for r in rows] == [
        (2, "22LT0000001", "Residential", "Open", "01/05/2022"),
        (3, "22LT0000002", None, "Closed", "1/6/2022 09:00 AM"),
        (4, "22LT0000001", "Residential", "Open", "01/05/2022"),
    ]
    assert rows[0].style == "Acme LLC\nvs\nDoe, Jan"
    deduped = {r.case_code: r.url for r in ex.dedupe_case_overviews(ex.extract_case_overviews(parsed)).collect()}
    assert deduped == {"22LT0000001": "CaseDetail.aspx?CaseID=1", "22LT0000002": "CaseDetail.aspx?CaseID=2"}


def test_layout_and_parties(parsed):
    layout = {r.page_ord: (r.has_related, r.party_table, r.docket_table) for r in ex.detect_party_layout(parsed).collect()}
    assert layout == {2: (True, 5, 6), 4: (False, 4, 5), 5: (False, 4, 5)}
    parties = [tuple(r) for r in ex.extract_case_parties(parsed).orderBy("ordinal").collect()]
    assert parties == [
        (2, 1, "22LT0000001", "Defendant", "Doe, Jan", "1 Elm St Portland OR\u00a097201", "02/01/2022", "Et Al"),
        (2, 2, "22LT0000001", "Agent", "Example Mgmt", None, None, None),
        (2, 3, "22LT0000001", "Plaintiff", "Acme LLC", None, None, None),
    ]


def test_lawyers_title_case_and_pairing(parsed):
    rows = [(r.name, r.status, r.striked) for r in ex.extract_lawyers(parsed).orderBy("ordinal").collect()]
    # "lee kim" has no status left to pair with and is dropped; "max ray" likewise among struck names.
    assert rows == [("Pat O'Brien-Smith", "Retained", False), ("Ann Old", "Withdrawn", True)]


def test_judgments_decision_layouts(parsed):
    rows = [(r.case_type, r.party, r.decision, r.date) for r in ex.extract_judgments(parsed).orderBy("ordinal").collect()]
    assert rows == [
        ("Judgment - General", "Doe, Jan", "Stipulated", "03/06/2022"),
        ("Judgment - General Dismissal", None, "Comment: moved out", "03/07/2022"),
        ("Judgment - Money Award", None, "Monetary Award $10", "03/08/2022 x"),
    ]


def test_events(parsed):
    rows = {r.ordinal: r for r in ex.extract_case_events(parsed).collect()}
    assert len(rows) == 5
    assert rows[1].title == "Complaint" and rows[1].link == "Doc.aspx?ID=7" and rows[1].creation_date == "01/04/2022 9:27 PM"
    h = rows[2]
    assert (h.title, h.time, h.officer, h.result, h.status, h.status_date) == (
        "Hearing - Landlord/Tenant", "8:15 AM) (Judicial Officer:\u00a0Becker, Tomas", "Becker, Tomas",
        "FTA - Default", "Held", "Held",
    )
    m = rows[3]
    assert (m.time, m.officer, m.canceled) == ("11:45 AM", "Aldana, Rosa", "CANCELED")
    assert (rows[4].signed_date, rows[4].issued_date) == ("02/09/2022", None)
    assert (rows[5].signed_date, rows[5].issued_date) == (None, "02/10/2022")


def test_links(parsed):
    assert [tuple(r) for r in ex.first_document_links(parsed).collect()] == [(2, "22LT0000001", "Doc.aspx?ID=7")]
    urls = ex.complaint_file_links(parsed, "https://x.invalid/").collect()
    assert urls[0].file_urls == ["https://x.invalid/D.aspx?d=0", "https://x.invalid/D.aspx?d=2"]


def test_broken_pages_are_reported_not_fatal(pages):
    errors = {r.page_ord: r.reason for r in ex.page_parse_errors(pages).collect()}
    assert errors == {4: "truncated", 5: "empty", 6: "no_table"}


def test_cases_to_refetch(pages, parsed):
    rows = {r.case_code: r.reason for r in ex.cases_to_refetch(ex.extract_case_overviews(parsed), pages).collect()}
    assert rows == {"22LT0000002": "broken"}


def test_pages_from_html_files(spark, scratch):
    from pathlib import Path

    for name, html in {"listing/a.html": LISTING, "documents/case-22LT0000001.html": DOCS, "listing/notes.txt": "no page"}.items():
        file = Path(scratch) / name
        file.parent.mkdir(exist_ok=True)
        file.write_text(html, encoding="utf-8")
    listing = pg.read_pages_binary(spark, f"{scratch}/listing", "listing", "Lane")
    documents = pg.read_pages_binary(spark, f"{scratch}/documents", "documents")
    tables = jobs.pages_to_tables(pg.parse_pages(listing.unionByName(documents)))
    overviews = tables["case_overviews"].collect()
    assert overviews and {r.location for r in overviews} == {"Lane"}
    assert {r.case_code for r in tables["files"].collect()} == {"22LT0000001"}
    again = pg.read_pages_binary(spark, f"{scratch}/listing", "listing").select("page_ord").collect()
    assert again == listing.select("page_ord").collect()
