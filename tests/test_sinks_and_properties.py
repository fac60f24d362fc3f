"""Sink round trips and properties that must hold on any data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.plans import flat_file as ff
from docketflow.plans import jobs
from docketflow.plans import reports as rp
from docketflow.sources import tables as tb


def test_csv_round_trip_quotes_newlines_nulls(spark, scratch):
    # Made-up party rows with awkward text.
    rows = [
        (1, "22LT1", 'Doe, "JJ"', "1 Elm\nSt", None, "Defendant", "  ", 2022),
        (2, "22LT1", "NA", " \tpadded\n ", "Et Al", "Plaintiff", None, 2022),
        (3, "22LT2", "Smith,\u00a0Ann\u00a0", "", None, "Agent", "01/02/2022", 2022),
    ]
    ddl = f"{schemas.CASE_PARTIES}, filing_year INT"
    df = spark.createDataFrame(rows, ddl)
    back = jobs.csv_round_trip(spark, df, f"{scratch}/csv", ddl).orderBy("id").collect()
    assert [tuple(r) for r in back] == [
        (1, "22LT1", 'Doe, "JJ"', "1 Elm\nSt", None, "Defendant", None, 2022),
        (2, "22LT1", None, "padded\n", "Et Al", "Plaintiff", None, 2022),
        (3, "22LT2", "Smith,\u00a0Ann\u00a0", None, None, "Agent", "01/02/2022", 2022),
    ]


def test_typed_export_is_identical(spark, scratch, sf001):
    tables = tb.read_case_tables(spark, sf001, tables=("case_overviews", "lawyers"))
    out = {r.table_name: (r.rows, r.identical) for r in jobs.typed_export(spark, tables, scratch).collect()}
    assert out["case_overviews"][1] and out["lawyers"][1]
    assert out["lawyers"][0] == tables["lawyers"].count()


def test_flat_file_one_row_per_case_and_status_flags_exclusive(spark, sf001):
    flat = ff.flat_file(tb.read_case_tables(spark, sf001, tables=schemas.MERGED_TABLES)).cache()
    assert flat.count() == flat.select("case_code").distinct().count()
    both = flat.where(
        (F.coalesce("OPEN", F.lit(0)) + F.coalesce("PENDING", F.lit(0)) + F.coalesce("CLOSED", F.lit(0))) > 1
    )
    assert both.count() == 0


def test_state_row_is_sum_of_courts(spark, sf001):
    flat = ff.flat_file(tb.read_case_tables(spark, sf001, tables=schemas.MERGED_TABLES))
    dim = tb.read_dimension(spark, sf001, "demographics")
    rows = rp.county_summary(flat, dim).collect()
    total = rows[-1]
    assert total.location == "Oregon"
    for col in ("Filings", "Dismissals", "Judgments to Evict", "Landlord has Lawyer", "Tenant has Lawyer"):
        assert total[col] == sum(r[col] for r in rows[:-1])


def test_empty_input_still_has_state_row(spark, sf001):
    flat = ff.flat_file(tb.read_case_tables(spark, sf001, tables=schemas.MERGED_TABLES)).where(F.lit(False))
    rows = rp.county_summary(flat, tb.read_dimension(spark, sf001, "demographics")).collect()
    assert len(rows) == 1 and rows[0].location == "Oregon" and rows[0].Filings == 0
