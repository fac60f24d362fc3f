"""Landlord spellings, components and the listing history against plain versions."""

from __future__ import annotations

import datetime as dt
import random

from docketflow.operators import history as hs
from docketflow.operators import landlords as ll
from docketflow.operators.components import connected_components


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    r = random.Random(4)
    names = {"", "AB", "ABCDEFGHI", "ABCDEFGHJ"}
    for _ in range(40):
        name = "".join(r.choices("ABÉ7", k=r.randrange(8, 45)))
        for _ in range(6):
            names.add(name)
            at = r.randrange(len(name) + 1)
            name = r.choice([name[:at] + r.choice("ABÉ7") + name[at:], name[:at] + name[at + 1 :], name[:at] + "A" + name[at + 1 :]])
    wanted = {
        frozenset((a, b)) for a in names for b in names if a < b and distance(a, b) <= min(len(a), len(b)) // 10
    }
    got = ll.similar_names(spark.createDataFrame([(n,) for n in names], "core STRING")).collect()
    assert {frozenset(p) for p in got} == wanted and len(wanted) > 50


def test_components_follow_long_chains(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(60)]
    random.Random(1).shuffle(chain)
    got = connected_components(spark.createDataFrame([*chain, ("x", "y"), ("y", "x"), ("z", "y")], "a STRING, b STRING"))
    assert sorted(map(tuple, got.collect())) == sorted([(f"n{i:03}", "n000") for i in range(61)] + [(n, "x") for n in "xyz"])
    assert connected_components(spark.createDataFrame([], "a STRING, b STRING")).count() == 0


def test_portfolios_join_variants_and_keep_look_alikes_apart(spark):
    # Made-up landlords.
    names = ["Acme Rentals LLC", "ACME RENTALS, LLC", "Acme Rental LLC", "Oak Lane Homes 12", "Oak Lane Houses 21", "J. Roe", "J Roe", "J Rob"]
    rows = [(f"c{i}", n, "Plaintiff") for i, n in enumerate(names)] + [("c9", "Acme Rentals LLC", "Plaintiff"), ("c9", "Acme Rentals LLC", "Agent"), ("c9", None, "Plaintiff")]
    parties = spark.createDataFrame(rows, "case_code STRING, name STRING, party_side STRING")
    outcomes = spark.createDataFrame([("c0", "Lane", 1), ("c9", "Linn", 0), ("c1", None, 1)], "case_code STRING, location STRING, Judgment_General INT")
    got = ll.landlord_portfolios(parties, ll.landlord_spellings(parties), outcomes)
    assert sorted(map(tuple, got.collect())) == [
        ("Acme Rentals LLC", 3, 4, 2, 2), ("J Rob", 1, 1, 0, 0), ("J Roe", 2, 2, 0, 0),
        ("Oak Lane Homes 12", 1, 1, 0, 0), ("Oak Lane Houses 21", 1, 1, 0, 0),
    ]


def test_history_rebuilds_every_week_and_takes_new_ones(spark, scratch):
    r = random.Random(2)
    weeks = [dt.date(2022, 1, 3) + dt.timedelta(days=7 * i) for i in range(6)]
    rows = [
        (2022, f"c{c}", "s\n", None, "1/2/2022", None, r.choice(["Open", "Open", "Closed", None]), "Lane", w)
        for c in range(30) for w in weeks if r.random() < 0.8
    ]
    columns = "filing_year INT, case_code STRING, style STRING, case_type STRING, date STRING, url STRING, status STRING, location STRING, snapshot_date DATE"
    stored = spark.createDataFrame([*rows, rows[0]], columns).cache()
    week = lambda w: stored.where(stored["snapshot_date"] == w)
    whole = hs.case_history(stored, weeks)
    for w in weeks:
        assert set(hs.as_of(whole, w).collect()) == set(week(w).drop("snapshot_date").collect())
    hs.write_history(hs.case_history(week(weeks[0]), weeks[:1]), scratch, weeks[0])
    for w in [*weeks[1:], weeks[-1]]:
        hs.add_week(spark, scratch, week(w), w)
    assert sorted(map(str, hs.read_history(spark, scratch).collect())) == sorted(map(str, whole.select(*hs.COLUMNS).collect()))
    # A whole history stored later takes the place of all earlier weeks.
    hs.write_history(whole, scratch, weeks[-1])
    assert hs.read_history(spark, scratch).count() == whole.count()
