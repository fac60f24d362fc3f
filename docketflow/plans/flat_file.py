"""One-row-per-case flat files.

The flat file joins the case overview with one aggregate per child table, all
keyed by case_code: party names, lawyers, judgment evidence and event evidence.
Each aggregate is already hash-partitioned on case_code, so the joins between
them reuse that partitioning instead of shuffling again.

Row set: every case with an overview or any defendant, agent or plaintiff row.
Judgments and events alone add no row to the current flat file; the legacy one
also adds cases with any judgment or a failure-to-appear flag.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import rules
from docketflow.functions.dates import flag, flag0, month_start, parse_date, within
from docketflow.functions.text import last_word, matches, split_head_name
from docketflow.operators import events as ev
from docketflow.operators import judgments as jd
from docketflow.operators import parties as pt

BASE_COLUMNS = [
    "case_code", "case_name", "date", "Oregon_Moratorium", "Multnomah_Moratorium", "status", "location",
    "plaintiff_name", "defendant_names", "defendant_addr", "Agent_Name", "tenant_lawyer", "landlord_lawyer",
    "landlord_has_lawyer", "tenant_has_lawyer", "month", "zip",
]
OUTCOME_COLUMNS = [
    "judgment", "Judgment_General", "Judgment_Dismissal", "Judgment_Creates_Lien", "FA", "SA", "writ", "Default",
    "OPEN", "PENDING", "CLOSED", "AGENT", "head_last_name", "head_first_name", "other_party",
]
FLAT_COLUMNS = BASE_COLUMNS + OUTCOME_COLUMNS
LEGACY_COLUMNS = [
    "case_code", "case_name", "date", "Oregon_Moratorium", "Multnomah_Moratorium", "status", "location",
    "plaintiff_name", "defendant_names", "defendant_addr", "Agent_Name", "Judgment_General",
    "Judgment_Creates_Lien", "Judgment_Dismissal", "tenant_lawyer", "landlord_lawyer", "FTA", "FTADefault",
    "FTAFirst", "landlord_has_lawyer", "tenant_has_lawyer", "FTAFirstXJudgmentGeneral", "month", "zip",
]


def moratorium_flags(
    cases: DataFrame,
    state: tuple[_dt.date, _dt.date | None] = rules.STATE_MORATORIUM,
    county: tuple[_dt.date, _dt.date | None] = rules.MULTNOMAH_MORATORIUM,
    county_name: str = rules.MULTNOMAH,
) -> DataFrame:
    """Add `date` (parsed) and the two moratorium flags, 1/0/NULL.

    The county flag is the three-valued AND of the period test and the location
    test, so a NULL date outside the county still gives 0. Pass `None` as an
    end for the open-ended legacy variant.
    """
    d = parse_date("date")
    return (
        cases.withColumn("date", d)
        .withColumn("Oregon_Moratorium", flag(within("date", state)))
        .withColumn(
            "Multnomah_Moratorium",
            flag(within("date", county) & (F.col("location") == county_name)),
        )
    )


def _order(tables: Mapping[str, DataFrame], table: str) -> tuple[str, ...]:
    return ("source_rank", "filing_year", "id") if "source_rank" in tables[table].columns else pt.ROW_ORDER


def base_flat_file(
    tables: Mapping[str, DataFrame],
    legacy: bool = False,
    state: tuple[_dt.date, _dt.date | None] | None = None,
    county: tuple[_dt.date, _dt.date | None] | None = None,
) -> DataFrame:
    """17 columns per case: filing, moratorium flags, parties, lawyers, month and zip.

    `tables` holds `case_overviews`, `case_parties` and `lawyers` of one
    snapshot, or merged tables carrying a `source_rank` that orders rows first.
    `legacy` turns caption newlines into spaces and uses open-ended moratoria.
    """
    if state is None:
        state = (rules.STATE_MORATORIUM[0], None) if legacy else rules.STATE_MORATORIUM
    if county is None:
        county = (rules.MULTNOMAH_MORATORIUM[0], None) if legacy else rules.MULTNOMAH_MORATORIUM
    cases = tables["case_overviews"].select("case_code", "style", "date", "status", "location")
    if legacy:
        cases = cases.withColumn("style", F.regexp_replace("style", "\n", " "))
    cases = moratorium_flags(cases, state, county).withColumnRenamed("style", "case_name")
    parties = tables["case_parties"]
    names = pt.party_summary(parties, _order(tables, "case_parties"))
    lawyer = pt.lawyer_summary(parties, tables["lawyers"]).select("case_code", "tenant_lawyer", "landlord_lawyer")
    flat = cases.join(names, "case_code", "full").join(lawyer, "case_code", "left")
    return flat.select(
        "case_code", "case_name", "date", "Oregon_Moratorium", "Multnomah_Moratorium", "status", "location",
        "plaintiff_name", "defendant_names", "defendant_addr", "Agent_Name", "tenant_lawyer", "landlord_lawyer",
        F.col("landlord_lawyer").isNotNull().cast("int").alias("landlord_has_lawyer"),
        F.col("tenant_lawyer").isNotNull().cast("int").alias("tenant_has_lawyer"),
        month_start("date").alias("month"),
        last_word("defendant_addr").alias("zip"),
    )


def outcome_columns(flat: DataFrame) -> DataFrame:
    """Final-judgment label, outcome flags and status flags from joined evidence.

    Expects `final_text` (joined final types or NULL) and `Judgment_Creates_Lien`.
    PENDING is 1 for a pending-type status with no general, dismissal or lien
    outcome; OPEN and CLOSED stay NULL when the status is NULL.
    """
    status = F.col("status")
    flat = (
        flat.withColumn("judgment", jd.judgment_label("final_text"))
        .withColumn("Judgment_General", jd.general_flag("judgment"))
        .withColumn("Judgment_Dismissal", jd.dismissal_flag("judgment"))
        .withColumn("Judgment_Creates_Lien", F.coalesce("Judgment_Creates_Lien", F.lit(0)))
    )
    no_outcome = (
        (F.col("Judgment_General") == 0) & (F.col("Judgment_Dismissal") == 0) & (F.col("Judgment_Creates_Lien") == 0)
    )
    return (
        flat.withColumn("OPEN", flag(status == "Open"))
        .withColumn("PENDING", flag0(matches(status, rules.PENDING_STATUS) & no_outcome))
        .withColumn("CLOSED", flag((status == "Closed") & (F.col("PENDING") == 0)))
    )


def flat_file(
    tables: Mapping[str, DataFrame],
    cutoff: _dt.date = rules.FIRST_APPEARANCE_CUTOFF,
) -> DataFrame:
    """The current 32-column flat file: base columns plus outcomes and evidence.

    Needs `case_overviews`, `case_parties`, `lawyers`, `judgments` and
    `case_events`. Judgments and events are each reduced once per case (final
    judgment, lien, stipulation and default evidence; first appearance, writ,
    stipulation and FTA evidence) before joining.
    """
    base = base_flat_file(tables)
    jsum = jd.judgment_summary(tables["judgments"], _order(tables, "judgments"))
    eev = ev.event_evidence(tables["case_events"], cutoff)
    flat = base.join(jsum, "case_code", "left").join(eev, "case_code", "left")
    flat = outcome_columns(flat)
    head = split_head_name("defendant_names")
    return flat.select(
        *BASE_COLUMNS,
        "judgment", "Judgment_General", "Judgment_Dismissal", "Judgment_Creates_Lien",
        F.coalesce("FA", F.lit(0)).alias("FA"),
        F.greatest(F.coalesce("SA_e", F.lit(0)), F.coalesce("SA_j", F.lit(0))).alias("SA"),
        F.coalesce("writ", F.lit(0)).alias("writ"),
        F.greatest(F.coalesce("Default_e", F.lit(0)), F.coalesce("Default_j", F.lit(0))).alias("Default"),
        "OPEN", "PENDING", "CLOSED",
        F.col("Agent_Name").isNotNull().cast("int").alias("AGENT"),
        head[0].alias("head_last_name"),
        head[1].alias("head_first_name"),
        head[2].alias("other_party"),
    )


def case_outcomes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per flat-file case: status, location, final-judgment label and the outcome and status flags.

    Needs `case_overviews`, `case_parties` (for the row set) and `judgments`.
    """
    cases = tables["case_overviews"].select("case_code", "status", "location")
    party_cases = (
        tables["case_parties"].where(F.col("party_side").isin(list(rules.PARTY_SIDES))).select("case_code").distinct()
    )
    rows = cases.join(party_cases, "case_code", "full")
    jsum = jd.judgment_summary(tables["judgments"], _order(tables, "judgments"))
    return outcome_columns(rows.join(jsum, "case_code", "left"))


def case_outcome_status(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per flat-file case: status, final-judgment label and the outcome and status flags."""
    return case_outcomes(tables).select(
        "case_code", "status", "judgment", "Judgment_General", "Judgment_Dismissal", "Judgment_Creates_Lien",
        "OPEN", "PENDING", "CLOSED",
    )


def flat_file_legacy(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The legacy 24-column flat file with any-judgment flags and FTA flags.

    Judgment flags come from any judgment of the listed types (NULL when the
    case has no judgment); FTA flags are 0 when absent. Cases with any judgment,
    an FTA result or an FTA first hearing are added to the base row set.
    """
    base = base_flat_file(tables, legacy=True)
    jflags = jd.judgment_flags_legacy(tables["judgments"])
    eflags = ev.legacy_event_flags(tables["case_events"]).where(
        (F.col("FTA") == 1) | (F.col("FTAFirst") == 1)
    )
    flat = base.join(jflags, "case_code", "full").join(eflags, "case_code", "full")
    fta_first = F.coalesce("FTAFirst", F.lit(0))
    return flat.select(
        "case_code", "case_name", "date", "Oregon_Moratorium", "Multnomah_Moratorium", "status", "location",
        "plaintiff_name", "defendant_names", "defendant_addr", "Agent_Name", "Judgment_General",
        "Judgment_Creates_Lien", "Judgment_Dismissal", "tenant_lawyer", "landlord_lawyer",
        F.coalesce("FTA", F.lit(0)).alias("FTA"),
        F.coalesce("FTADefault", F.lit(0)).alias("FTADefault"),
        fta_first.alias("FTAFirst"),
        F.coalesce("landlord_has_lawyer", F.lit(0)).alias("landlord_has_lawyer"),
        F.coalesce("tenant_has_lawyer", F.lit(0)).alias("tenant_has_lawyer"),
        flag((F.col("Judgment_General") == 1) & (fta_first == 1)).alias("FTAFirstXJudgmentGeneral"),
        "month", "zip",
    )


def overview_with_defendants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every overview column plus defendant names and addresses; caption newlines become spaces."""
    cases = tables["case_overviews"].select(
        "case_code", F.regexp_replace("style", "\n", " ").alias("style"), "case_type", "date", "url", "status",
        "location",
    )
    info = pt.defendant_info(tables["case_parties"], _order(tables, "case_parties"))
    return cases.join(info, "case_code", "full").select(
        "case_code", "style", "case_type", "date", "url", "status", "location", "defendant_names", "defendant_addr"
    )


def days_to_judgment(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per case with a parseable filing date and a final judgment: days to that judgment."""
    cases = tables["case_overviews"].select("case_code", "location", parse_date("date").alias("filed"))
    final = jd.final_judgment_summary(tables["judgments"], _order(tables, "judgments"))
    return (
        cases.where(F.col("filed").isNotNull())
        .join(final, "case_code")
        .select(
            "case_code",
            "location",
            "filed",
            "maxDate",
            F.datediff("maxDate", "filed").alias("days"),
            F.when(F.col("judgment").contains(";"), F.lit("MULTIPLE")).otherwise(F.col("judgment")).alias("judgment"),
        )
    )
