"""Column functions on small made-up values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from docketflow.functions.dates import month_start, parse_date, week_start
from docketflow.functions.text import last_word, matches, split_head_name, title_case, trim_unicode


def _one(spark, expr, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_parse_date_variants(spark):
    cases = {
        "01/05/2022": dt.date(2022, 1, 5),
        "1/5/2022": dt.date(2022, 1, 5),
        "  03/04/2021 09:00 AM": dt.date(2021, 3, 4),
        "02/30/2022": None,
        "13/01/2022": None,
        "TBD": None,
        "N/A": None,
        "": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, parse_date("v"), text) == want, text


def test_weeks_start_on_sunday_and_months_on_the_first(spark):
    assert _one(spark, week_start(F.col("v")), dt.date(2022, 1, 1), "v DATE") == dt.date(2021, 12, 26)
    assert _one(spark, week_start(F.col("v")), dt.date(2022, 3, 6), "v DATE") == dt.date(2022, 3, 6)
    assert _one(spark, month_start(F.col("v")), dt.date(2022, 3, 31), "v DATE") == dt.date(2022, 3, 1)


def test_title_case_restarts_after_any_non_letter(spark):
    assert _one(spark, title_case(F.col("v")), "o'brien-SMITH jr.") == "O'Brien-Smith Jr."
    assert _one(spark, title_case(F.col("v")), "ÉLODIE núñez") == "Élodie Núñez"
    assert _one(spark, title_case(F.col("v")), "3rd party") == "3Rd Party"


def test_head_name_split(spark):
    df = spark.createDataFrame([("Doe, Jan; Roe, Sam",), ("Solo",), (None,)], "v STRING")
    parts = split_head_name("v")
    rows = df.select(*[p.alias(f"p{i}") for i, p in enumerate(parts)]).collect()
    assert [tuple(r) for r in rows] == [("Doe", "Jan", "Roe, Sam"), ("Solo", "", ""), (None, None, None)]


def test_zip_is_last_word(spark):
    assert _one(spark, last_word("v"), "1 Elm St Portland OR 97201") == "97201"
    assert _one(spark, last_word("v"), "NA") == "NA"
    assert _one(spark, last_word("v"), None) is None


def test_trim_covers_no_break_spaces(spark):
    assert _one(spark, trim_unicode("v"), "\u00a0 Aldana, Rosa\u00a0\n") == "Aldana, Rosa"
    assert _one(spark, trim_unicode("v"), "Aldana,\u00a0Rosa") == "Aldana,\u00a0Rosa"


def test_missing_text_never_matches(spark):
    assert _one(spark, matches("v", "(?i)vacated"), None) is False
    assert _one(spark, ~matches("v", "(?i)vacated"), None) is True
