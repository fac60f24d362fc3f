"""Docket-event rules: failure-to-appear, first appearance, writs and hearing summaries.

Every per-case flag is a `max` over a 0/1 expression, which Spark aggregates
partially before the shuffle, so a consolidated case with a large share of all
events costs no more than any other key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import rules
from docketflow.functions.dates import flag0, month_start, parse_date
from docketflow.functions.text import is_in, matches, trim_unicode
from docketflow.operators.positions import number_within


def fta_cases(events: DataFrame) -> DataFrame:
    """Distinct cases with a result of exactly 'FTA - Default' or 'Failure to Appear'."""
    return (
        events.where(F.col("result").isin(list(rules.FTA_RESULTS)))
        .select("case_code")
        .distinct()
        .withColumn("FTA", F.lit(1))
    )


def fta_default_cases(events: DataFrame) -> DataFrame:
    """Distinct cases with a result of exactly 'FTA - Default'."""
    return (
        events.where(F.col("result") == rules.FTA_DEFAULT_RESULT)
        .select("case_code")
        .distinct()
        .withColumn("FTADefault", F.lit(1))
    )


def fta_first_hearing(events: DataFrame) -> DataFrame:
    """Each case's first hearing in row order (not date order), flagged on an FTA result.

    The first row is `min(struct(filing_year, id, ...))`, an aggregate with a
    map-side combine, instead of a row_number window over the whole case.
    """
    hearings = events.where(matches("title", rules.HEARING_TITLE))
    first = hearings.groupBy("case_code").agg(
        F.min(F.struct("filing_year", "id", "title", "result")).alias("f")
    )
    return first.select(
        "case_code",
        F.col("f.title").alias("title"),
        F.col("f.result").alias("result"),
        flag0(matches("f.result", rules.FTA_RESULT)).alias("FTAFirst"),
    )


def first_appearance_expr(cutoff: _dt.date = rules.FIRST_APPEARANCE_CUTOFF) -> F.Column:
    return is_in("title", rules.FIRST_APPEARANCE_TITLES) & F.coalesce(
        parse_date("date") < F.lit(cutoff), F.lit(False)
    )


def first_appearance_flag(events: DataFrame, cutoff: _dt.date = rules.FIRST_APPEARANCE_CUTOFF) -> DataFrame:
    """Per case with events: 1 when a first-appearance hearing is dated before the cutoff."""
    return events.groupBy("case_code").agg(F.max(flag0(first_appearance_expr(cutoff))).alias("FA"))


def writ_flag(events: DataFrame) -> DataFrame:
    """Per case with events: 1 when any title contains 'writ' in any case ('Written' too)."""
    return events.groupBy("case_code").agg(F.max(flag0(matches("title", rules.WRIT_TITLE))).alias("writ"))


def event_evidence(events: DataFrame, cutoff: _dt.date = rules.FIRST_APPEARANCE_CUTOFF) -> DataFrame:
    """Per case, every event-based flag of the flat file in one aggregate.

    FA, writ, SA_e (stipulation or non-compliance title), Default_e (FTA result).
    """
    return events.groupBy("case_code").agg(
        F.max(flag0(first_appearance_expr(cutoff))).alias("FA"),
        F.max(flag0(matches("title", rules.WRIT_TITLE))).alias("writ"),
        F.max(flag0(is_in("title", rules.STIPULATION_TITLES))).alias("SA_e"),
        F.max(flag0(matches("result", rules.FTA_RESULT))).alias("Default_e"),
    )


def legacy_event_flags(events: DataFrame) -> DataFrame:
    """Per case with events: FTA, FTADefault (exact results) and FTAFirst in one pass.

    FTAFirst takes the first hearing in row order; the flags are NULL-free 0/1.
    """
    is_hearing = matches("title", rules.HEARING_TITLE)
    agg = events.groupBy("case_code").agg(
        F.max(flag0(F.col("result").isin(list(rules.FTA_RESULTS)))).alias("FTA"),
        F.max(flag0(F.col("result") == rules.FTA_DEFAULT_RESULT)).alias("FTADefault"),
        F.min(F.when(is_hearing, F.struct("filing_year", "id", "result"))).alias("_first"),
    )
    return agg.select(
        "case_code",
        "FTA",
        "FTADefault",
        F.when(F.col("_first").isNotNull(), flag0(matches("_first.result", rules.FTA_RESULT)))
        .otherwise(0)
        .alias("FTAFirst"),
    )


def hearing_summary(events: DataFrame) -> DataFrame:
    """Per case with hearings: count, canceled, missed (FTA result) and the first hearing date."""
    h = events.where(matches("title", rules.HEARING_TITLE))
    return h.groupBy("case_code").agg(
        F.count(F.lit(1)).alias("hearings"),
        F.count(F.when(F.col("canceled") == "CANCELED", 1)).alias("canceled"),
        F.count(F.when(matches("result", rules.FTA_RESULT), 1)).alias("missed"),
        F.min(parse_date("date")).alias("first_hearing"),
    )


def officer_hearing_load(events: DataFrame) -> DataFrame:
    """Hearings per judicial officer (trimmed) and month, with failures to appear."""
    d = parse_date("date")
    rows = events.where(F.col("officer").isNotNull() & d.isNotNull()).select(
        trim_unicode("officer").alias("officer"),
        month_start(d).alias("month"),
        "result",
    )
    return rows.groupBy("officer", "month").agg(
        F.count(F.lit(1)).alias("hearings"),
        F.count(F.when(matches("result", rules.FTA_RESULT), 1)).alias("fta"),
    )


def row_ordinals(events: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Number each case's rows 1.. in (filing_year, id) order, ignoring dates.

    A plain row_number window sends a whole case to one task, and one
    consolidated case can hold a large share of all events; rows are numbered
    within id ranges of `bucket_size` instead (see `number_within`).
    """
    rows = events.select("case_code", "filing_year", "id")
    bucket = F.struct(F.col("filing_year"), F.floor(F.col("id") / F.lit(bucket_size)))
    return number_within(rows, "case_code", bucket, ["id"]).select("case_code", "filing_year", "id", "ordinal")
