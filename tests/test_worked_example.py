"""A five-case worked example checked field by field.

The cases are made up for the test. They cover tied final judgments, a struck
lawyer, the text 'NA' as a zip, the first-appearance cutoff, an unmatched
lawyer, an inclusive moratorium bound, a vacated judgment and a judgment with
no date.
"""

from __future__ import annotations

import datetime as dt

import pytest

from docketflow.plans import flat_file as ff
from docketflow.plans import reports as rp

SNAP, YEAR = dt.date(2022, 11, 16), 2022


def _df(spark, ddl, rows):
    return spark.createDataFrame([r + (SNAP, YEAR) for r in rows], f"{ddl}, snapshot_date DATE, filing_year INT")


@pytest.fixture(scope="module")
def tables(spark):
    from docketflow import schemas

    cases = _df(spark, schemas.CASE_OVERVIEWS, [
        ("22LT001", None, None, "01/03/2022", None, "Closed", "Multnomah"),
        ("22LT002", None, None, "02/10/2022", None, "Closed", "Multnomah"),
        ("22LT003", None, None, "09/01/2022", None, "Open", "Umatilla-Hermiston"),
        ("21LT004", None, None, "02/01/2021", None, "Appeal", "Multnomah"),
        ("22LT005", None, None, "03/01/2022", None, "Closed", "Lane"),
    ])
    parties = _df(spark, schemas.CASE_PARTIES, [
        (1, "22LT001", "Doe, Jan", "1 Elm St Portland OR 97201", None, "Defendant", None),
        (2, "22LT001", "Roe, Sam", "1 Elm St Portland OR 97201", None, "Defendant", None),
        (3, "22LT001", "Example Mgmt", None, None, "Agent", None),
        (4, "22LT001", "Acme LLC", None, None, "Plaintiff", None),
        (5, "22LT002", "Poe, Al", None, None, "Defendant", None),
        (6, "22LT002", "Birch LP", None, None, "Plaintiff", None),
        (7, "22LT003", "All Occupants", "2 Oak St Hermiston OR 97838", None, "Defendant", None),
    ])
    lawyers = _df(spark, schemas.LAWYERS, [
        (1, "22LT001", "Acme LLC", "Pat O'Neil", None, False),
        (2, "22LT002", "Poe, Al", "Lee Kim", None, True),
        (3, "22LT003", "Nobody", "Max Ray", None, False),
    ])
    judgments = _df(spark, schemas.JUDGMENTS, [
        (1, "22LT001", "Judgment - General", None, "Default", "01/20/2022"),
        (2, "22LT001", "Judgment - Supplemental Creates Lien", None, None, "02/15/2022"),
        (3, "22LT002", "Judgment - General", None, None, "03/06/2022"),
        (4, "22LT002", "Judgment - General Dismissal", None, "Stipulated", "03/06/2022"),
        (5, "21LT004", "Judgment - General Dismissal", None, None, "03/01/2021"),
        (6, "21LT004", "Judgment - General", None, "Vacated", "04/01/2021"),
        (7, "22LT005", "Judgment - General", None, None, "03/20/2022"),
        (8, "22LT005", "Judgment - General", None, None, None),
    ])
    ev_cols = ["id", "case_code", "date", "title", "result"]
    events_rows = [
        (1, "22LT001", "01/12/2022", "Hearing - Landlord/Tenant", "FTA - Default"),
        (2, "22LT001", "01/25/2022", "Writ - Execution", None),
        (3, "22LT003", "09/09/2022", "Hearing", None),
        (4, "22LT003", "09/20/2022", "Hearing - Mediation", "Failure to Appear"),
    ]
    full = []
    for r in events_rows:
        d = dict(zip(ev_cols, r))
        full.append((d["id"], d["case_code"], d["date"], d["title"], None, None, None, None, None, None, None,
                     d["result"], None, None))
    events = _df(spark, schemas.CASE_EVENTS, full)
    return {"case_overviews": cases, "case_parties": parties, "lawyers": lawyers, "judgments": judgments,
            "case_events": events}


E2 = {
    # case: judgment, General, Dismissal, Lien, FA, SA, writ, Default, OPEN, PENDING, CLOSED, LL, TL, MultMor, zip
    "22LT001": ("Judgment - General", 1, 0, 1, 1, 0, 1, 1, 0, 0, 1, 1, 0, 0, "97201"),
    "22LT002": ("MULTIPLE", 0, 0, 0, 0, 1, 0, 0, 0, 1, 0, 0, 1, 0, "NA"),
    "22LT003": ("No Judgment", 0, 0, 0, 0, 1, 0, 1, 1, 0, 0, 0, 0, 0, "97838"),
    "21LT004": ("Judgment - General Dismissal", 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, None),
    "22LT005": ("No Judgment", 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0, None),
}
E2_COLS = ["judgment", "Judgment_General", "Judgment_Dismissal", "Judgment_Creates_Lien", "FA", "SA", "writ",
           "Default", "OPEN", "PENDING", "CLOSED", "landlord_has_lawyer", "tenant_has_lawyer",
           "Multnomah_Moratorium", "zip"]


def test_flat_file(tables):
    flat = ff.flat_file(tables)
    assert flat.columns == ff.FLAT_COLUMNS
    got = {r["case_code"]: tuple(r[c] for c in E2_COLS) for r in flat.collect()}
    assert got == E2


def test_flat_file_lists_and_names(tables):
    row = {r["case_code"]: r for r in ff.flat_file(tables).collect()}["22LT001"]
    assert row["defendant_names"] == "Doe, Jan; Roe, Sam"
    assert row["defendant_addr"] == "1 Elm St Portland OR 97201"
    assert row["landlord_lawyer"] == "Pat O'Neil"
    assert (row["head_last_name"], row["head_first_name"], row["other_party"]) == ("Doe", "Jan", "Roe, Sam")
    assert row["month"] == dt.date(2022, 1, 1)


E3 = {
    # General, Lien, Dismissal, FTA, FTADefault, FTAFirst, FTAFirstXJudgmentGeneral
    "22LT001": (1, 1, 0, 1, 1, 1, 1),
    "22LT002": (1, 0, 1, 0, 0, 0, 0),
    "22LT003": (None, None, None, 1, 0, 0, 0),
    "21LT004": (1, 0, 1, 0, 0, 0, 0),
    "22LT005": (1, 0, 0, 0, 0, 0, 0),
}


def test_flat_file_legacy(tables):
    cols = ["Judgment_General", "Judgment_Creates_Lien", "Judgment_Dismissal", "FTA", "FTADefault", "FTAFirst",
            "FTAFirstXJudgmentGeneral"]
    flat = ff.flat_file_legacy(tables)
    assert flat.columns == ff.LEGACY_COLUMNS
    got = {r["case_code"]: tuple(r[c] for c in cols) for r in flat.collect()}
    assert got == E3


def test_county_summary(spark, tables):
    dim = spark.createDataFrame(
        [("1", "Lane", 1.0, 1.0, 1.0, 1000, 1.0), ("2", "Multnomah", 1.0, 1.0, 1.0, 4000, 1.0),
         ("3", "Oregon", 1.0, 1.0, 1.0, 10000, 1.0)],
        "GEOID STRING, NAM STRING, AllPov DOUBLE, NHWhite DOUBLE, RentrUntsP DOUBLE, RentrUnts BIGINT, POC DOUBLE",
    )
    out = rp.county_summary(ff.flat_file(tables), dim).collect()
    got = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[11]) for r in out]
    assert got == [
        ("Lane", 1, 0, 0, 0, 0, 0, pytest.approx(0.1)),
        ("Multnomah", 2, 0, 1, 0, 1, 1, pytest.approx(0.05)),
        ("Umatilla-Hermiston", 1, 0, 0, 1, 0, 0, None),
        ("Oregon", 4, 0, 1, 1, 1, 1, pytest.approx(0.04)),
    ]


def test_weekly_judgments(tables):
    counts = rp.weekly_judgments(tables["judgments"], tables["case_overviews"])
    pivot = rp.weekly_pivot(counts)
    assert pivot.columns == ["location", "week", "Judgment - General", "Judgment - General Dismissal",
                             "Judgment - Supplemental Creates Lien"]
    assert [tuple(r) for r in pivot.collect()] == [
        ("Multnomah", dt.date(2022, 1, 16), 1, None, None),
        ("Multnomah", dt.date(2022, 2, 13), None, None, 1),
        ("Multnomah", dt.date(2022, 3, 6), 1, 1, None),
    ]


def test_open_cases_unknown_when_a_status_is_missing(spark, tables):
    cases = tables["case_overviews"].union(
        _df(spark, "case_code STRING, style STRING, case_type STRING, date STRING, url STRING, status STRING, "
            "location STRING", [("22LT009", None, None, "05/05/2022", None, None, "Lane")])
    )
    flat = ff.flat_file({**tables, "case_overviews": cases})
    rows = {r["location"]: r["Open Cases"] for r in rp.county_summary(
        flat, tables["case_overviews"].sparkSession.createDataFrame(
            [], "GEOID STRING, NAM STRING, AllPov DOUBLE, NHWhite DOUBLE, RentrUntsP DOUBLE, RentrUnts BIGINT, "
                "POC DOUBLE")).collect()}
    assert rows["Lane"] is None and rows["Oregon"] is None and rows["Multnomah"] == 0
