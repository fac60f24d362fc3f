"""Landlords under several spellings: names that differ in a few characters are one landlord.

Names are compared by their letters and digits in upper case. Two of them match when at
most a tenth of the shorter one's characters are inserted, deleted or replaced; chains of
matches connect further names. A name cut into one part more than it may have changes
keeps at least one part whole, and that part lies near its old place in the other name.
So only names that share such a part are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import rules
from docketflow.operators.components import connected_components

# One change is allowed for each so many characters of the shorter name.
CHARACTERS_PER_CHANGE = 10


def name_core(c: str) -> F.Column:
    """Letters and digits of a name in upper case."""
    return F.regexp_replace(F.upper(c), r"[^\p{L}\p{N}]+", "")


def similar_names(cores: DataFrame) -> DataFrame:
    """Pairs a, b of different values of the column `core` that match.

    Each value is cut into parts, which the values of its length or slightly more are
    searched for around the place where the part would be.
    """
    step = CHARACTERS_PER_CHANGE
    sized = cores.select("core", F.length("core").alias("size")).where(F.col("size") >= step).distinct()
    # A part's first character, counted from 0, and its characters.
    first, width = f"part * short div (short div {step} + 1)", f"(part + 1) * short div (short div {step} + 1)"
    cut = sized.withColumnRenamed("size", "short").withColumn("part", F.explode(F.expr(f"sequence(0, short div {step})")))
    cut = cut.selectExpr("core AS a", "short", "part", f"substring(core, {first} + 1, {width} - {first}) AS piece")
    sought = sized.withColumn("short", F.explode(F.expr(f"sequence(size - size div {step}, size)")))
    sought = sought.where(f"short >= {step} AND size - short <= short div {step}")
    sought = sought.withColumn("part", F.explode(F.expr(f"sequence(0, short div {step})")))
    # Characters inserted before the part, less those deleted: the changes after it must suffice for the rest.
    most = f"short div {step}"
    shifts = f"sequence(-(({most} - size + short) div 2), ({most} + size - short) div 2)"
    sought = sought.withColumn("place", F.explode(F.expr(f"transform({shifts}, s -> {first} + s)")))
    sought = sought.where(f"place >= 0 AND place + {width} - {first} <= size")
    sought = sought.selectExpr("core AS b", "short", "part", f"substring(core, place + 1, {width} - {first}) AS piece").distinct()
    near = F.expr(f"a != b AND levenshtein(a, b) <= short div {step}")
    return cut.join(sought, ["short", "part", "piece"]).where(near).select("a", "b").distinct()


def landlord_spellings(parties: DataFrame) -> DataFrame:
    """Each plaintiff name (`spelling`) with its landlord: the matching name of most cases, ties to the smallest."""
    names = parties.where((F.col("party_side") == rules.PLAINTIFF) & F.col("name").isNotNull())
    cases = names.groupBy("name").agg(F.countDistinct("case_code").alias("cases")).withColumn("core", name_core("name"))
    groups = connected_components(similar_names(cases)).withColumnRenamed("node", "core")
    cases = cases.join(groups, "core", "left").withColumn("owner", F.coalesce("component", "core"))
    best = cases.groupBy("owner").agg(F.min(F.struct((-F.col("cases")).alias("fewest"), "name"))["name"].alias("landlord"))
    return cases.join(best, "owner").select(F.col("name").alias("spelling"), "landlord")


def landlord_portfolios(parties: DataFrame, spellings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per landlord: spellings, distinct cases, their courts and how many ended in an eviction judgment.

    `outcomes` has case_code, location and Judgment_General, as the flat file does.
    """
    names = parties.where(F.col("party_side") == rules.PLAINTIFF).select("case_code", F.col("name").alias("spelling"))
    rows = names.join(spellings, "spelling").select("landlord", "case_code").distinct().join(outcomes, "case_code", "left")
    counts = rows.groupBy("landlord").agg(
        F.countDistinct("case_code").alias("cases"),
        F.countDistinct("location").alias("courts"),
        F.countDistinct(F.when(F.col("Judgment_General") == 1, F.col("case_code"))).alias("evictions"),
    )
    known = spellings.groupBy("landlord").agg(F.count(F.lit(1)).alias("spellings"))
    return known.join(counts, "landlord").select("landlord", "spellings", "cases", "courts", "evictions")
