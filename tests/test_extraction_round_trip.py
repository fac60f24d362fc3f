"""Render stored case rows as case pages, extract them again, and compare.

The renderer writes the page layout the extraction reads (party table, docket
with dispositions and other events); both share one reading of that layout, so
the hand-written pages in test_pages.py cover the layout itself. This test
covers the values: every stored name, address, type, decision and date must
come back unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from html import escape

import pytest

from docketflow import schemas
from docketflow.operators import extract as ex
from docketflow.sources import pages as pg
from docketflow.sources import tables as tb


def _text(v) -> str:
    return "" if v is None else escape(v, quote=False)


def _detail_page(parties, judgments, events) -> str:
    party_rows = []
    for p in parties:
        party_rows.append(f"<tr><th>{p['party_side']}</th><th>{_text(p['name'])}</th><td></td><td></td><td></td></tr>")
        party_rows.append(f"<tr><td>{_text(p['addr'])}</td></tr>")
    docket = ["<tr><th colspan='4'>DISPOSITIONS</th></tr>"]
    for j in judgments:
        decision = "" if j["decision"] is None else f"<div><table><tr><td>{_text(j['decision'])}</td></tr></table></div>"
        docket.append(f"<tr><th>{_text(j['date'])}</th><td></td><td></td><td><b>{_text(j['case_type'])}</b>{decision}</td></tr>")
    docket.append("<tr><th>OTHER EVENTS AND HEARINGS</th></tr>")
    for e in events:
        docket.append(f"<tr><th>{_text(e['date'])}</th><td></td><td></td><td><b>{_text(e['title'])}</b></td></tr>")
    return (
        "<html><body><table><tr><td>Skip</td></tr></table><table><tr><td>Location</td></tr></table>"
        "<table><tr><th>Case</th></tr></table>"
        f"<table><tr><th colspan='4'>PARTY INFORMATION</th></tr>{''.join(party_rows)}</table>"
        f"<table>{''.join(docket)}</table></body></html>"
    )


@pytest.fixture(scope="module")
def stored(spark):
    from tests.conftest import data_root

    root = str(data_root() / "sf0.001")
    t = tb.read_case_tables(spark, root, tables=("case_parties", "judgments", "case_events"))
    parties = [r.asDict() for r in t["case_parties"].where("name IS NOT NULL AND name <> ''").collect()]
    judgments = [
        r.asDict() for r in t["judgments"].where("case_type LIKE '%Judgment -%' AND (decision IS NULL OR decision <> '')").collect()
    ]
    events = [r.asDict() for r in t["case_events"].where("title IS NOT NULL AND title <> ''").collect()]
    return parties, judgments, events


@pytest.fixture(scope="module")
def extracted(spark, stored):
    parties, judgments, events = stored
    cases = sorted({r["case_code"] for r in parties + judgments + events})

    def by(rows, c):
        return sorted((r for r in rows if r["case_code"] == c), key=lambda r: r["id"])

    pages = [
        (i, "detail", f"CaseDetail.aspx?i={i}", "Lane", c, _detail_page(by(parties, c), by(judgments, c), by(events, c)),
         dt.datetime(2022, 11, 21))
        for i, c in enumerate(cases, start=1)
    ]
    df = spark.createDataFrame(pages, schemas.COURT_PAGES)
    return ex.distinct_pages(pg.parse_pages(df)).cache()


def _none_if_empty(v):
    return None if v == "" else v


def test_parties_come_back(stored, extracted):
    parties, _, _ = stored
    want = Counter((p["case_code"], p["party_side"], p["name"], _none_if_empty(p["addr"])) for p in parties)
    got = Counter((r.case_code, r.party_side, r.name, r.addr) for r in ex.extract_case_parties(extracted).collect())
    assert got == want


def test_judgments_come_back(stored, extracted):
    _, judgments, _ = stored
    want = Counter(
        (j["case_code"], j["case_type"], j["decision"], _none_if_empty(j["date"])) for j in judgments
    )
    got = Counter((r.case_code, r.case_type, r.decision, r.date) for r in ex.extract_judgments(extracted).collect())
    assert got == want


def test_events_come_back(stored, extracted):
    _, _, events = stored
    want = Counter((e["case_code"], _none_if_empty(e["date"]), e["title"]) for e in events)
    got = Counter((r.case_code, r.date, r.title) for r in ex.extract_case_events(extracted).collect())
    assert got == want
