"""Judgment rules: which judgments still stand, the final one, and per-case flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import rules
from docketflow.functions.dates import flag0, parse_date
from docketflow.functions.text import collect_ordered, contains, is_in, join_list, matches, or_token

ROW_ORDER = ("filing_year", "id")


def effective_judgments(judgments: DataFrame) -> DataFrame:
    """Judgments that still stand, with the date parsed.

    Drops supplemental judgments and vacated or set-aside decisions. A NULL type
    or decision matches nothing, so those rows stay (a bare negated `rlike` would
    drop every judgment without a decision).
    """
    return judgments.where(~undone_expr()).withColumn("date", parse_date("date"))


def undone_expr() -> F.Column:
    """A judgment that no longer stands: supplemental, or vacated or set aside (NULL text never matches)."""
    return matches("case_type", rules.SUPPLEMENTAL_TYPE) | matches("decision", rules.UNDONE_DECISION)


def _latest_dates(effective: DataFrame) -> DataFrame:
    """Per case: the latest effective date, only for cases whose dates all parse."""
    per_case = effective.groupBy("case_code").agg(
        F.max("date").alias("_max_date"),
        (F.count("date") == F.count(F.lit(1))).alias("_all_dated"),
    )
    return per_case.where("_all_dated").select("case_code", "_max_date")


def _keep_latest(effective: DataFrame, latest_dates: DataFrame) -> DataFrame:
    return (
        effective.join(latest_dates, "case_code")
        .where(F.col("date") == F.col("_max_date"))
        .drop("_max_date")
        .select(*effective.columns)
    )


def latest_judgments(effective: DataFrame) -> DataFrame:
    """Every effective judgment on its case's latest date, ties included.

    A case with any unparseable date contributes nothing, as a missing date makes
    the maximum unknown. The per-case maximum is a partial aggregate joined back,
    rather than a window, so one case with very many judgments is not gathered
    into a single task before reduction.
    """
    return _keep_latest(effective, _latest_dates(effective))


def final_judgment(latest: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Per case: count, distinct types (NULL counts as one), joined distinct types, date."""
    types = collect_ordered(order, or_token("case_type"))
    return latest.groupBy("case_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.size(F.array_distinct(F.collect_list(or_token("case_type")))).cast("bigint").alias("nDistinct"),
        join_list(types, distinct=True).alias("judgment"),
        F.max("date").alias("maxDate"),
    )


def judgment_label(final_text) -> F.Column:
    """'No Judgment' without a final judgment, 'MULTIPLE' for several types, else the type."""
    c = F.col(final_text) if isinstance(final_text, str) else final_text
    return (
        F.when(c.isNull(), F.lit("No Judgment"))
        .when(c.contains(";"), F.lit("MULTIPLE"))
        .otherwise(c)
    )


def lien_expr() -> F.Column:
    """A judgment that creates a lien and was not vacated (supplemental ones count)."""
    return matches("case_type", rules.LIEN_TYPE) & ~matches("decision", rules.VACATED_DECISION)


def lien_flag(judgments: DataFrame) -> DataFrame:
    """Per case with judgments: 1 when any judgment creates a lien and was not vacated."""
    return judgments.groupBy("case_code").agg(F.max(flag0(lien_expr())).alias("Judgment_Creates_Lien"))


def judgment_evidence(judgments: DataFrame) -> DataFrame:
    """Per case, every judgment-based flag in one aggregate.

    Judgment_Creates_Lien (lien not vacated), SA_j (decision mentions a
    stipulation) and Default_j (decision mentions FTA or default).
    """
    return judgments.groupBy("case_code").agg(*_evidence_aggs())


def _evidence_aggs() -> list[F.Column]:
    return [
        F.max(flag0(lien_expr())).alias("Judgment_Creates_Lien"),
        F.max(flag0(matches("decision", rules.STIPULATED_DECISION))).alias("SA_j"),
        F.max(flag0(matches("decision", rules.DEFAULT_DECISION))).alias("Default_j"),
    ]


def _case_groups(judgments: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per case: judgment flags, latest standing date, and standing (date, position, type, rows) groups.

    Two aggregates and no join. The first reduces rows to one per case,
    standing or not, date and type, keeping the earliest row position, the row
    count and the flags; the second reduces those per case. What a case
    collects is bounded by its distinct dates times types, however many rows it
    has, and both steps combine map-side, so a case with a large share of all
    judgments is no hot spot.
    """
    rows = judgments.select(
        "case_code",
        parse_date("date").alias("date"),
        "case_type",
        (~undone_expr()).alias("_eff"),
        F.struct(*[F.col(c) for c in order]).alias("_pos"),
        *_evidence_flags(),
    )
    groups = rows.groupBy("case_code", "_eff", "date", "case_type").agg(
        F.min("_pos").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.max("_lien").alias("_lien"),
        F.max("_sa").alias("_sa"),
        F.max("_def").alias("_def"),
    )
    eff = F.col("_eff")
    per_case = groups.groupBy("case_code").agg(
        F.max("_lien").alias("Judgment_Creates_Lien"),
        F.max("_sa").alias("SA_j"),
        F.max("_def").alias("Default_j"),
        F.max(F.when(eff, F.col("date"))).alias("_max"),
        F.max(F.when(eff & F.col("date").isNull(), F.lit(1))).alias("_undated"),
        F.collect_list(F.when(eff, F.struct("date", "_first", "case_type", "_n"))).alias("_g"),
    )
    latest = F.array_sort(F.filter("_g", lambda g: g["date"] == F.col("_max")))
    has_final = F.col("_undated").isNull() & F.col("_max").isNotNull()
    return per_case.withColumn("_latest", F.when(has_final, latest))


def _types(latest) -> F.Column:
    return F.transform(latest, lambda g: F.coalesce(g["case_type"], F.lit(rules.NULL_TOKEN)))


def judgment_summary(judgments: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Per case with judgments: the final-judgment text and every judgment flag.

    The final text is the distinct standing types on the latest date in row
    order, or NULL when any standing judgment has no parseable date.
    """
    g = _case_groups(judgments, order)
    return g.select(
        "case_code", "Judgment_Creates_Lien", "SA_j", "Default_j",
        join_list(_types(F.col("_latest")), distinct=True).alias("final_text"),
    )


def final_judgment_summary(judgments: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Per case with a final judgment: row count, distinct types (NULL as one), joined types, date.

    The same result as `final_judgment(latest_judgments(effective_judgments(j)))`,
    computed without a join.
    """
    g = _case_groups(judgments, order).where(F.col("_latest").isNotNull() & (F.size("_latest") > 0))
    latest = F.col("_latest")
    return g.select(
        "case_code",
        F.aggregate(latest, F.lit(0).cast("bigint"), lambda acc, x: acc + x["_n"]).alias("n"),
        F.size(F.array_distinct(F.transform(latest, lambda x: x["case_type"]))).cast("bigint").alias("nDistinct"),
        join_list(_types(latest), distinct=True).alias("judgment"),
        F.col("_max").alias("maxDate"),
    )


def _evidence_flags() -> list[F.Column]:
    return [
        flag0(lien_expr()).alias("_lien"),
        flag0(matches("decision", rules.STIPULATED_DECISION)).alias("_sa"),
        flag0(matches("decision", rules.DEFAULT_DECISION)).alias("_def"),
    ]


def judgment_flags_legacy(judgments: DataFrame) -> DataFrame:
    """Legacy flags from any judgment of the listed types, vacated ones included.

    A label absent from the data simply counts as 0; NULL types count as 0.
    """
    return judgments.groupBy("case_code").agg(
        F.max(flag0(is_in("case_type", rules.LEGACY_GENERAL_JUDGMENTS))).alias("Judgment_General"),
        F.max(flag0(is_in("case_type", rules.LEGACY_LIEN_JUDGMENTS))).alias("Judgment_Creates_Lien"),
        F.max(flag0(is_in("case_type", rules.LEGACY_DISMISSAL_JUDGMENTS))).alias("Judgment_Dismissal"),
    )


def judgment_type_counts(judgments: DataFrame) -> DataFrame:
    """Per case and judgment type (NULL its own value): number of judgment rows."""
    return judgments.groupBy("case_code", "case_type").agg(F.count(F.lit(1)).alias("n"))


def general_flag(label) -> F.Column:
    return flag0(is_in(label, rules.GENERAL_JUDGMENTS))


def dismissal_flag(label) -> F.Column:
    return flag0(contains(label, rules.DISMISSAL_LABEL))


def with_location(judgments: DataFrame, cases: DataFrame) -> DataFrame:
    """Each judgment row with its case's location (NULL when the case has no overview)."""
    loc = cases.select("case_code", "location")
    return judgments.join(loc, "case_code", "left")
