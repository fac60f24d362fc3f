"""Queries without an exact statement, checked against brute-force versions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from docketflow import entrypoints as ep
from docketflow.functions.dates import parse_date
from docketflow.functions.text import trim_unicode
from docketflow.sources import tables as tb


def test_distinct_defendants_within_five_percent(spark, sf001):
    est = {r.location: r.defendants_est for r in ep.approx_distinct_defendants_by_county(spark, sf001).collect()}
    cases = tb.read_table(spark, sf001, "case_overviews").where(parse_date("date") >= F.lit("2022-01-01"))
    parties = tb.read_table(spark, sf001, "case_parties").where(
        (F.col("party_side") == "Defendant") & F.col("name").isNotNull()
    )
    exact = {
        r.location: r.n
        for r in parties.join(cases.select("case_code", "location"), "case_code")
        .groupBy("location")
        .agg(F.countDistinct(F.lower(trim_unicode("name"))).alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for loc, n in exact.items():
        assert abs(est[loc] - n) <= 0.05 * n


def test_days_quantiles_within_one_percent_rank(spark, sf001):
    days = ep.days_to_judgment(spark, sf001)
    got = {r.location: r for r in ep.approx_median_days_to_judgment(spark, sf001).collect()}
    by_loc: dict = {}
    for r in days.collect():
        by_loc.setdefault(r.location, []).append(r.days)
    assert got.keys() == by_loc.keys()
    for loc, values in by_loc.items():
        values.sort()
        n = len(values)
        assert got[loc].cases == n
        slack = math.ceil(0.01 * n)
        for q, est in ((0.5, got[loc].p50_days), (0.9, got[loc].p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_pivot_matches_long_counts(spark, sf001):
    pivot = ep.weekly_judgment_pivot(spark, sf001)
    long = ep.weekly_judgments(spark, sf001).where(F.col("case_type").isNotNull())
    labels = [c for c in pivot.columns if c not in ("location", "week")]
    assert labels == sorted(labels)
    cells = {
        (r.location, r.week, lab): r[lab]
        for r in pivot.collect()
        for lab in labels
        if r[lab] is not None
    }
    assert cells == {(r.location, r.week, r.case_type): r.n for r in long.collect()}
