"""Per-case party and lawyer summaries.

All party summaries come from one `groupBy("case_code")` over the party rows,
and both lawyer sides from the lawyer-to-party match reduced first to distinct
names per case, so the flat file does not shuffle child rows once per summary.
Row order within a case is given by `order` (default filing_year, then id):
Spark has no scan order, so the position a list relies on is made explicit.
Name lists that keep repeats are as long as the case's party rows by
definition; lists of distinct names are bounded by the distinct names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import rules
from docketflow.functions.text import collect_ordered, join_list, or_token

ROW_ORDER = ("filing_year", "id")


def by_side(parties: DataFrame, side: str) -> DataFrame:
    """Party rows of one side, matched exactly."""
    return parties.where(F.col("party_side") == side)


def party_summary(parties: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """One row per case with a defendant, agent or plaintiff row.

    Columns: defendant_names (repeats kept), defendant_addr (first occurrence of
    each text), Agent_Name, plaintiff_name; NULL values are written as 'NA' and
    a side without rows gives NULL.
    """
    side = F.col("party_side")
    rows = parties.where(side.isin(list(rules.PARTY_SIDES)))
    name, addr = or_token("name"), or_token("addr")
    return rows.groupBy("case_code").agg(
        join_list(collect_ordered(order, name, side == rules.DEFENDANT)).alias("defendant_names"),
        join_list(collect_ordered(order, addr, side == rules.DEFENDANT), distinct=True).alias("defendant_addr"),
        join_list(collect_ordered(order, name, side == rules.AGENT)).alias("Agent_Name"),
        join_list(collect_ordered(order, name, side == rules.PLAINTIFF)).alias("plaintiff_name"),
    )


def defendant_info(parties: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Per case: all defendant names (repeats kept) and the distinct addresses, joined by '; '."""
    d = by_side(parties, rules.DEFENDANT)
    return d.groupBy("case_code").agg(
        join_list(collect_ordered(order, or_token("name"))).alias("defendant_names"),
        join_list(collect_ordered(order, or_token("addr")), distinct=True).alias("defendant_addr"),
    )


def agent_names(parties: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Per case: all agent names, repeats kept, joined by '; '."""
    a = by_side(parties, rules.AGENT)
    return a.groupBy("case_code").agg(join_list(collect_ordered(order, or_token("name"))).alias("Agent_Name"))


def plaintiff_names(parties: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Per case: all plaintiff names, repeats kept, joined by '; '."""
    p = by_side(parties, rules.PLAINTIFF)
    return p.groupBy("case_code").agg(join_list(collect_ordered(order, or_token("name"))).alias("plaintiff_name"))


def lawyers_by_party(parties: DataFrame, lawyers: DataFrame, keep_order: bool = False) -> DataFrame:
    """Give each lawyer row the side of every party row it names.

    Matching is on case_code and the exact party name, NULL matching NULL. A
    lawyer naming no party keeps one row with NULL party_id and party_side;
    repeated party names fan out. With `keep_order`, the order keys of both rows
    are kept as `p_ord` and `l_ord` structs for ordered summaries.
    """
    p = parties.select(
        F.col("case_code").alias("p_case"),
        F.col("name").alias("p_name"),
        F.col("id").alias("party_id"),
        "party_side",
        F.struct(*[F.col(c) for c in _order_cols(parties)]).alias("p_ord"),
    )
    law = lawyers.select(
        F.col("id").alias("lawyer_id"),
        "case_code",
        "party_name",
        F.col("name").alias("lawyer_name"),
        "status",
        F.struct(*[F.col(c) for c in _order_cols(lawyers)]).alias("l_ord"),
    )
    joined = law.join(
        p,
        (law["case_code"] == p["p_case"]) & law["party_name"].eqNullSafe(p["p_name"]),
        "left",
    )
    cols = ["lawyer_id", "party_id", "case_code", "party_name", "party_side", "lawyer_name", "status"]
    if keep_order:
        cols += ["p_ord", "l_ord"]
    return joined.select(*cols)


def _order_cols(df: DataFrame) -> list[str]:
    """Order keys present in a frame: an optional source rank, then filing_year, id."""
    return [c for c in ("source_rank", "filing_year", "id") if c in df.columns]


def _first_seen(parties: DataFrame, lawyers: DataFrame, sides: tuple[str, ...]) -> DataFrame:
    """Distinct represented parties and lawyers per case and side, with their first position.

    Each matched row yields a party entry and a lawyer entry; one partial
    aggregate keeps the first position of each distinct value, so what a case
    later collects is bounded by its distinct names, not by its rows.
    """
    m = lawyers_by_party(parties, lawyers, keep_order=True).where(F.col("party_side").isin(list(sides)))
    entries = m.select(
        "case_code",
        "party_side",
        F.struct("p_ord", "l_ord").alias("pos"),
        F.explode(
            F.array(
                F.struct(F.lit("party").alias("kind"), or_token("party_name").alias("value")),
                F.struct(F.lit("lawyer").alias("kind"), or_token("lawyer_name").alias("value")),
            )
        ).alias("e"),
    )
    return entries.groupBy("case_code", "party_side", "e.kind", "e.value").agg(F.min("pos").alias("first"))


def _joined(side: str, kind: str) -> F.Column:
    where = (F.col("party_side") == side) & (F.col("kind") == kind)
    return join_list(collect_ordered(("first",), "value", where))


def lawyer_summary(parties: DataFrame, lawyers: DataFrame) -> DataFrame:
    """Per case: represented defendants and plaintiffs with their distinct lawyers.

    Order is the matched party row's position, then the lawyer row's; each name
    appears once, at its first position. Struck lawyers count like active ones.
    """
    first = _first_seen(parties, lawyers, (rules.DEFENDANT, rules.PLAINTIFF))
    return first.groupBy("case_code").agg(
        _joined(rules.DEFENDANT, "party").alias("tenant_party"),
        _joined(rules.DEFENDANT, "lawyer").alias("tenant_lawyer"),
        _joined(rules.PLAINTIFF, "party").alias("landlord_party"),
        _joined(rules.PLAINTIFF, "lawyer").alias("landlord_lawyer"),
    )


def side_lawyers(parties: DataFrame, lawyers: DataFrame, side: str) -> DataFrame:
    """Per case: the distinct represented parties of one side and their distinct lawyers."""
    out = "tenant_lawyer" if side == rules.DEFENDANT else "landlord_lawyer"
    first = _first_seen(parties, lawyers, (side,))
    return first.groupBy("case_code").agg(
        _joined(side, "party").alias("party"), _joined(side, "lawyer").alias(out)
    )
