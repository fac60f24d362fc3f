"""How cases move: time until a judgment, the steps of an eviction, and who decides."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docketflow import rules
from docketflow.functions.dates import parse_date
from docketflow.functions.text import is_in, matches, trim_unicode
from docketflow.operators import judgments as jd
from docketflow.plans import flat_file as ff


def undecided_share_by_day(tables: Mapping[str, DataFrame], snapshot: _dt.date) -> DataFrame:
    """Per court and day on which cases were decided: the share of cases undecided for longer (a Kaplan-Meier estimate).

    A case without a standing judgment counts as undecided up to the snapshot and leaves
    the cases at risk after that. Cases with an unreadable judgment or a negative time are left out.
    """
    cases = tables["case_overviews"].select("case_code", "location", parse_date("date").alias("filed"))
    final = jd.final_judgment_summary(tables["judgments"]).select("case_code", "maxDate")
    standing = jd.effective_judgments(tables["judgments"]).select("case_code").distinct().withColumn("standing", F.lit(True))
    cases = cases.where("filed IS NOT NULL").join(final, "case_code", "left").join(standing, "case_code", "left")
    cases = cases.where("maxDate IS NOT NULL OR standing IS NULL")
    days = F.datediff(F.coalesce("maxDate", F.lit(snapshot)), "filed")
    leaving = cases.groupBy("location", days.alias("days")).agg(
        F.count(F.lit(1)).alias("cases"), F.count("maxDate").alias("decided")
    )
    # From here on a court has a row for each number of days at most.
    by_day = Window.partitionBy("location").orderBy("days")
    rest = leaving.where("days >= 0").withColumn("at_risk", F.sum("cases").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    share = F.product(1 - F.col("decided") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return rest.where("decided > 0").select("location", "days", "at_risk", "decided", share.alias("undecided_share"))


def eviction_timeline(tables: Mapping[str, DataFrame], snapshot: _dt.date, since: _dt.date = rules.REPORT_SINCE) -> DataFrame:
    """Per court, cases that go from filing to first appearance, eviction judgment and writ, and median days of each step.

    A step is the earliest not before the one it follows. Each case's dates are made
    distinct before they are shuffled, so a case with very many events has a list of days, not of events.
    """
    events = tables["case_events"].select("case_code", "title", "canceled", "status", parse_date("date").alias("date"))
    valid = F.col("date") <= F.lit(snapshot)
    events = events.where(valid & ~is_in("canceled", ["CANCELED"]) & ~is_in("status", ["CANCELED"]))
    steps = events.groupBy("case_code").agg(
        F.collect_set(F.when(is_in("title", rules.FIRST_APPEARANCE_TITLES), F.col("date"))).alias("appearances"),
        F.collect_set(F.when(matches("title", rules.WRIT_TITLE), F.col("date"))).alias("writs"),
    )
    evictions = jd.effective_judgments(tables["judgments"]).where(is_in("case_type", rules.GENERAL_JUDGMENTS))
    evictions = evictions.groupBy("case_code").agg(F.collect_set("date").alias("evictions"))
    cases = tables["case_overviews"].select("case_code", "location", parse_date("date").alias("filed"))
    cases = cases.where(F.col("filed") >= F.lit(since)).join(steps, "case_code", "left").join(evictions, "case_code", "left")
    previous = "filed"
    for step in ("appearance", "eviction", "writ"):
        earliest = F.expr(f"array_min(filter({step}s, d -> d >= {previous}))")
        cases = cases.withColumn(step, earliest).withColumn(f"days_to_{step}", F.datediff(step, previous))
        previous = step
    return cases.groupBy("location").agg(
        F.count(F.lit(1)).alias("filings"),
        *[F.count(s).alias(f"{s}s") for s in ("appearance", "eviction", "writ")],
        *[F.percentile(f"days_to_{s}", 0.5).alias(f"days_to_{s}") for s in ("appearance", "eviction", "writ")],
    )


def officer_decisions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per court and judicial officer: cases decided, evictions and dismissals.

    The officer is that of the last hearing on or before the final judgment. Hearings are
    first reduced to the last one of each day, so a very long docket is not joined row by row.
    """
    final = jd.final_judgment_summary(tables["judgments"]).select("case_code", "maxDate")
    hearings = tables["case_events"].withColumn("day", parse_date("date"))
    hearings = hearings.where("day IS NOT NULL AND officer IS NOT NULL")
    hearings = hearings.where(~is_in("canceled", ["CANCELED"]) & ~is_in("status", ["CANCELED"]))
    daily = hearings.groupBy("case_code", "day").agg(F.max(F.struct("filing_year", "id", "officer")).alias("h"))
    deciding = final.join(daily, "case_code").where("day <= maxDate").groupBy("case_code").agg(F.max(F.struct("day", "h"))["h"]["officer"].alias("officer"))
    outcomes = ff.case_outcomes(tables).select("case_code", "location", "Judgment_General", "Judgment_Dismissal")
    rows = final.join(deciding, "case_code", "left").join(outcomes, "case_code", "left")
    return rows.groupBy("location", trim_unicode("officer").alias("officer")).agg(
        F.countDistinct("case_code").alias("cases"),
        F.countDistinct(F.when(F.col("Judgment_General") == 1, F.col("case_code"))).alias("evictions"),
        F.countDistinct(F.when(F.col("Judgment_Dismissal") == 1, F.col("case_code"))).alias("dismissals"),
    )
