"""County, weekly, monthly and ranking reports over the flat file and judgments.

Reports group on small keys (court, week, month, zip, plaintiff). All their
aggregates are counts and sums, which Spark combines map-side before the
shuffle, so a court holding a large share of the cases is no hot spot.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow import rules
from docketflow.functions.dates import month_start, parse_date, week_start
from docketflow.functions.text import squeeze_spaces, trim_unicode
from docketflow.operators import parties as pt

COUNTY_COUNTS = [
    "Filings", "Dismissals", "Judgments to Evict", "Open Cases", "Landlord has Lawyer", "Tenant has Lawyer",
]


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def county_counts(flat: DataFrame, since: _dt.date = rules.REPORT_SINCE) -> DataFrame:
    """Per court, for cases filed since the start date: filings and outcome counts.

    `Open Cases` is NULL for a court where any case has an unknown status, as a
    sum over an unknown value is unknown; the other counts skip missing flags.
    """
    rows = flat.where(F.col("date") >= F.lit(since))
    return rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("Filings"),
        _count_if(F.col("Judgment_Dismissal") == 1).alias("Dismissals"),
        _count_if(F.col("Judgment_General") == 1).alias("Judgments to Evict"),
        F.when(F.count(F.lit(1)) == F.count("OPEN"), _count_if(F.col("OPEN") == 1)).alias("Open Cases"),
        _count_if(F.col("landlord_has_lawyer") == 1).alias("Landlord has Lawyer"),
        _count_if(F.col("tenant_has_lawyer") == 1).alias("Tenant has Lawyer"),
    )


def with_total(counts: DataFrame, label: str = rules.STATE_NAME) -> DataFrame:
    """Append a total row that sums each count; it exists even for empty input.

    A global aggregate always returns one row, unlike a rollup, and a NULL in
    any court's figure makes the total NULL, like the figure itself.
    """
    sums = []
    for c in COUNTY_COUNTS:
        col = F.col(f"`{c}`")
        sums.append(F.when(F.count(F.lit(1)) == F.count(col), F.coalesce(F.sum(col), F.lit(0))).cast("bigint").alias(c))
    total = counts.agg(*sums).select(F.lit(label).alias("location"), *COUNTY_COUNTS)
    return counts.withColumn("_total", F.lit(0)).unionByName(total.withColumn("_total", F.lit(1)))


def county_summary(flat: DataFrame, demographics: DataFrame, since: _dt.date = rules.REPORT_SINCE) -> DataFrame:
    """County and state counts with demographics and filings per 100 renter units.

    The demographics table is one row per county plus the state (fixed size), so
    it is broadcast. A court with no demographics row (or zero renter units)
    gets a NULL rate. Sorted by court with the state row last.
    """
    counts = with_total(county_counts(flat, since))
    dim = F.broadcast(
        demographics.select(
            F.col("NAM"),
            F.col("AllPov").alias("Poverty Rate"),
            F.col("RentrUntsP").alias("Percent Renter Units"),
            F.col("RentrUnts").alias("Number of Renter Units"),
            F.col("POC").alias("Percent POC"),
        )
    )
    joined = counts.join(dim, counts["location"] == dim["NAM"], "left")
    rate = F.try_divide(F.col("Filings") * F.lit(100.0), F.col("`Number of Renter Units`").cast("double"))
    rate = F.when(F.col("`Number of Renter Units`") != 0, rate)
    return joined.orderBy("_total", "location").select(
        "location", *[F.col(f"`{c}`") for c in COUNTY_COUNTS],
        "`Poverty Rate`", "`Percent Renter Units`", "`Number of Renter Units`", "`Percent POC`",
        rate.alias("Filing Rate per 100 Rental Units"),
    )


def dated_judgments(judgments: DataFrame, cases: DataFrame, since: _dt.date = rules.REPORT_SINCE) -> DataFrame:
    """Judgments since the start date with their case's court and Sunday-start week."""
    loc = cases.select("case_code", "location")
    j = judgments.withColumn("_d", parse_date("date")).where(F.col("_d") >= F.lit(since))
    return j.join(loc, "case_code", "left").withColumn("week", week_start("_d"))


def weekly_judgment_counts(judgments: DataFrame, cases: DataFrame, since: _dt.date = rules.REPORT_SINCE) -> DataFrame:
    """Judgments per court, Sunday-start week and type; every judgment counts."""
    return (
        dated_judgments(judgments, cases, since)
        .groupBy("location", "week", "case_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def weekly_judgments(
    judgments: DataFrame,
    cases: DataFrame,
    location: str = rules.WEEKLY_REPORT_LOCATION,
    since: _dt.date = rules.REPORT_SINCE,
) -> DataFrame:
    """Judgments per Sunday-start week and type for one court since the start date.

    Supplemental, vacated and set-aside judgments are all counted.
    """
    rows = dated_judgments(judgments, cases, since).where(F.col("location") == location)
    return rows.groupBy("location", "week", "case_type").agg(F.count(F.lit(1)).alias("n"))


# Column of the weekly report for judgments whose type is missing.
NO_TYPE = "NA"


def judgment_labels(counts: DataFrame) -> list[str]:
    """Distinct judgment types of a weekly count table, sorted (a short list)."""
    rows = counts.select(F.coalesce("case_type", F.lit(NO_TYPE))).distinct().collect()
    return sorted(r[0] for r in rows)


def weekly_pivot(counts: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """One row per court and week, one count column per judgment type sorted by label.

    Absent cells stay NULL. Give `labels` to fix the columns; otherwise they are
    read from the data. Judgments without a type have the column `NA`.
    """
    if labels is None:
        labels = judgment_labels(counts)
    labels = sorted(labels)
    return (
        counts.withColumn("case_type", F.coalesce("case_type", F.lit(NO_TYPE)))
        .groupBy("location", "week")
        .pivot("case_type", list(labels))
        .agg(F.sum("n"))
        .orderBy("location", "week")
    )


def monthly_filings(flat: DataFrame) -> DataFrame:
    """Filings per court and month, with eviction judgments and dismissals."""
    return (
        flat.where(F.col("month").isNotNull())
        .groupBy("location", "month")
        .agg(
            F.count(F.lit(1)).alias("filings"),
            _count_if(F.col("Judgment_General") == 1).alias("evictions"),
            _count_if(F.col("Judgment_Dismissal") == 1).alias("dismissals"),
        )
    )


def zip_filings(flat: DataFrame, since: _dt.date = rules.REPORT_SINCE) -> DataFrame:
    """Filings, eviction judgments and tenant representation per court and defendant zip."""
    return (
        flat.where(F.col("date") >= F.lit(since))
        .groupBy("location", "zip")
        .agg(
            F.count(F.lit(1)).alias("filings"),
            _count_if(F.col("Judgment_General") == 1).alias("evictions"),
            _count_if(F.col("tenant_has_lawyer") == 1).alias("tenant_represented"),
        )
    )


def outcome_of(flat: DataFrame) -> F.Column:
    return (
        F.when(F.col("Judgment_General") == 1, F.lit("eviction"))
        .when(F.col("Judgment_Dismissal") == 1, F.lit("dismissal"))
        .when(F.col("judgment") != "No Judgment", F.lit("other"))
        .otherwise(F.lit("none"))
    )


def outcomes_by_representation(flat: DataFrame, since: _dt.date = rules.REPORT_SINCE) -> DataFrame:
    """Per court: cases by tenant and landlord representation and by final outcome."""
    rows = flat.where(F.col("date") >= F.lit(since)).withColumn("outcome", outcome_of(flat))
    return rows.groupBy("location", "tenant_has_lawyer", "landlord_has_lawyer", "outcome").agg(
        F.count(F.lit(1)).alias("cases")
    )


def plaintiff_filing_ranking(flat: DataFrame, since: _dt.date = rules.REPORT_SINCE, k: int = 20) -> DataFrame:
    """The top-k plaintiffs by filings since the start date.

    Counting is a partial aggregate, so the one landlord with a third of all
    cases is combined map-side. The ranking window then runs over one row per
    plaintiff; it is global by nature, and `k` bounds what it keeps.
    """
    per = (
        flat.where((F.col("date") >= F.lit(since)) & F.col("plaintiff_name").isNotNull())
        .groupBy("plaintiff_name")
        .agg(
            F.count(F.lit(1)).alias("filings"),
            _count_if(F.col("Judgment_General") == 1).alias("evictions"),
            _count_if(F.col("landlord_has_lawyer") == 1).alias("with_lawyer"),
        )
    )
    top = per.orderBy(F.col("filings").desc(), F.col("plaintiff_name").asc()).limit(k)
    w = Window.orderBy(F.col("filings").desc(), F.col("plaintiff_name").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "plaintiff_name", "filings", "evictions", "with_lawyer"
    )


def filing_windows(
    cases: DataFrame,
    years: Sequence[int] = (2020, 2021, 2022),
    step: int = rules.WINDOW_STEP_DAYS,
    length: int = rules.WINDOW_LENGTH_DAYS,
    per_year: int = rules.WINDOWS_PER_YEAR,
) -> DataFrame:
    """Filings per court and search window, empty cells included.

    Windows start on 1 January plus `step`*i days and last `length`+1 days (at most
    a year), so they can overlap, and the last of a year can run into the next. A
    filing counts in every window that holds its date. Its windows follow from the
    day of the year, so counting needs no range join; the grid is courts x windows,
    both small.
    """
    d = parse_date("date")
    filed = cases.where(F.col("location").isNotNull()).select("location", d.alias("d"))
    by_year = filed.select("location", "d", F.explode(F.array(F.year("d"), F.year("d") - 1)).alias("year"))
    day = F.datediff("d", F.make_date("year", F.lit(1), F.lit(1)))
    first = F.greatest(F.lit(0), F.ceil((day - length) / step).cast("int"))
    last = F.least(F.lit(per_year - 1), F.floor(day / step).cast("int"))
    in_windows = by_year.where(F.col("year").isin([int(y) for y in years]) & (first <= last))
    hits = (
        in_windows.select("location", "year", F.explode(F.sequence(first, last)).alias("idx"))
        .groupBy("location", "year", F.expr(f"date_add(make_date(year, 1, 1), {int(step)} * idx)").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("filings"))
    )
    # The grid: every court gets the fixed list of windows through a generator.
    window_list = F.array(
        *[
            F.struct(F.lit(int(y)).alias("year"), F.lit(_dt.date(int(y), 1, 1) + _dt.timedelta(days=step * i)).alias("window_start"))
            for y in years
            for i in range(per_year)
        ]
    )
    cells = (
        filed.select("location")
        .distinct()
        .select("location", F.explode(window_list).alias("w"))
        .select("location", "w.year", "w.window_start", F.date_add("w.window_start", length).alias("window_end"))
    )
    return (
        cells.join(hits, ["location", "year", "window_start"], "left")
        .select("location", "year", "window_start", "window_end", F.coalesce("filings", F.lit(0)).alias("filings"))
    )


def case_search(
    cases: DataFrame,
    prefix: str = "22LT",
    locations: Sequence[str] | None = None,
    start: _dt.date = _dt.date(2022, 1, 1),
    end: _dt.date = _dt.date(2022, 12, 31),
) -> DataFrame:
    """Cases by number prefix, courts and filing-date range (inclusive), date parsed."""
    rows = cases.where(F.col("case_code").startswith(prefix)).withColumn("date", parse_date("date"))
    if locations is not None:
        rows = rows.where(F.col("location").isin(list(locations)))
    return rows.where(F.col("date").between(F.lit(start), F.lit(end))).select(
        "case_code", "style", "case_type", "date", "url", "status", "location", "filing_year"
    )


def repeat_eviction_addresses(parties: DataFrame, cases: DataFrame) -> DataFrame:
    """Defendant addresses (normalised) named in two or more cases, with filing range.

    Addresses are reduced to distinct (address, case) pairs first, so a busy
    address shuffles one row per case rather than per party row.
    """
    pairs = (
        parties.where((F.col("party_side") == rules.DEFENDANT) & F.col("addr").isNotNull())
        .select(F.upper(squeeze_spaces("addr")).alias("address"), "case_code")
        .distinct()
    )
    filed = cases.groupBy("case_code").agg(
        F.min(parse_date("date")).alias("_first"), F.max(parse_date("date")).alias("_last")
    )
    return (
        pairs.join(filed, "case_code", "left")
        .groupBy("address")
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.min("_first").alias("first_filed"),
            F.max("_last").alias("last_filed"),
        )
        .where(F.col("cases") >= 2)
    )


def approx_distinct_defendants(
    parties: DataFrame, cases: DataFrame, since: _dt.date = rules.REPORT_SINCE, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct defendant names per court (HyperLogLog++), names trimmed and lower-cased."""
    recent = cases.where(parse_date("date") >= F.lit(since)).select("case_code", "location")
    names = parties.where((F.col("party_side") == rules.DEFENDANT) & F.col("name").isNotNull()).select(
        "case_code", F.lower(trim_unicode("name")).alias("n")
    )
    return (
        names.join(recent, "case_code")
        .groupBy("location")
        .agg(F.approx_count_distinct("n", rsd).cast("double").alias("defendants_est"))
    )


def approx_days_quantiles(days: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to judgment per court.

    `percentile_approx` keeps a bounded sketch per group and always returns a
    value from the data; with the default accuracy the rank error is at most
    1/accuracy of the group size.
    """
    return days.groupBy("location").agg(
        F.count(F.lit(1)).alias("cases"),
        F.percentile_approx("days", 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx("days", 0.9, accuracy).cast("int").alias("p90_days"),
    )


def representation_by_quarter(flat: DataFrame, since: _dt.date = rules.REPORT_SINCE) -> DataFrame:
    """Per court and filing quarter: representation shares and eviction rates by tenant representation.

    Shares are over the quarter's cases; an eviction rate is NULL when its
    group has no cases.
    """
    rows = flat.where(F.col("date") >= F.lit(since)).withColumn("quarter", F.trunc("date", "quarter"))
    tenant = F.col("tenant_has_lawyer") == 1
    evicted = F.col("Judgment_General") == 1
    counts = rows.groupBy("location", "quarter").agg(
        F.count(F.lit(1)).alias("cases"),
        _count_if(F.col("landlord_has_lawyer") == 1).alias("landlord_represented"),
        _count_if(tenant).alias("tenant_represented"),
        _count_if(evicted & tenant).alias("evictions_represented"),
        _count_if(evicted & ~tenant).alias("evictions_unrepresented"),
    )
    unrepresented = F.col("cases") - F.col("tenant_represented")
    return counts.select(
        "location",
        "quarter",
        "cases",
        (F.col("landlord_represented") / F.col("cases")).alias("landlord_share"),
        (F.col("tenant_represented") / F.col("cases")).alias("tenant_share"),
        F.try_divide(F.col("evictions_represented").cast("double"), F.col("tenant_represented")).alias(
            "eviction_rate_represented"
        ),
        F.try_divide(F.col("evictions_unrepresented").cast("double"), unrepresented).alias(
            "eviction_rate_unrepresented"
        ),
    )


def default_judgment_share(flat: DataFrame) -> DataFrame:
    """Per court and filing month: eviction judgments, how many followed a default, and the share."""
    evictions = flat.where((F.col("Judgment_General") == 1) & F.col("month").isNotNull())
    counts = evictions.groupBy("location", "month").agg(
        F.count(F.lit(1)).alias("evictions"),
        _count_if(F.col("Default") == 1).alias("after_default"),
    )
    return counts.withColumn("default_share", F.col("after_default") / F.col("evictions"))


def upcoming_court_dates(events: DataFrame, base: DataFrame, since: _dt.date) -> DataFrame:
    """Court dates on or after `since` that are not canceled, with the case's court and tenants.

    `base` is the base flat file. Repeated docket rows are dropped before the join, so a
    case stored twice shows each date once. A case that is not in `base` keeps its dates.
    """
    standing = ~F.col("canceled").eqNullSafe("CANCELED") & ~F.col("status").eqNullSafe("CANCELED")
    # The stored time can run on into an officer clause; the hour ends at the first bracket.
    hour = F.substring_index("time", ")", 1).alias("time")
    dates = (
        events.where(F.col("time").isNotNull() & standing & (parse_date("date") >= F.lit(since)))
        .select("case_code", parse_date("date").alias("court_date"), hour, "title", "officer")
        .distinct()
    )
    cases = base.select("case_code", "location", "defendant_names", "defendant_addr", "tenant_has_lawyer")
    return dates.join(cases, "case_code", "left")


def lawyer_caseloads(
    flat: DataFrame, parties: DataFrame, lawyers: DataFrame, since: _dt.date = rules.REPORT_SINCE
) -> DataFrame:
    """Per lawyer and side: cases filed since a start date, their courts, and eviction judgments.

    A case counts once per lawyer and side, however often it names the lawyer.
    """
    sides = F.col("party_side").isin(rules.PLAINTIFF, rules.DEFENDANT)
    named = pt.lawyers_by_party(parties, lawyers).where(sides & F.col("lawyer_name").isNotNull())
    named = named.select("lawyer_name", "party_side", "case_code").distinct()
    cases = flat.where(F.col("date") >= F.lit(since)).select("case_code", "location", "Judgment_General")
    return (
        named.join(cases, "case_code")
        .groupBy("lawyer_name", "party_side")
        .agg(
            F.count_distinct("case_code").alias("cases"),
            F.count_distinct("location").alias("courts"),
            F.count_distinct(F.when(F.col("Judgment_General") == 1, F.col("case_code"))).alias("evictions"),
        )
    )


def monthly_search_coverage(
    stored: DataFrame, crawled: DataFrame, years: Sequence[int] = (2020, 2021, 2022)
) -> DataFrame:
    """Per court and calendar month: cases stored, cases crawled, and those only one side has.

    `missed` cases are stored but listed nowhere in the crawl; `added` ones the other way
    round. Every court has every month, so a search that failed shows as a row of zeros.
    """

    def per_month(rows: DataFrame, others: DataFrame, total: str, alone: str) -> DataFrame:
        month = month_start(parse_date("date")).alias("window_start")
        known = others.select("case_code").distinct().withColumn("_known", F.lit(True))
        cases = rows.select("location", month, "case_code").distinct().join(known, "case_code", "left")
        return cases.groupBy("location", "window_start").agg(
            F.count(F.lit(1)).alias(total), _count_if(F.col("_known").isNull()).alias(alone)
        )

    months = F.array(*[F.lit(_dt.date(int(y), m, 1)) for y in years for m in range(1, 13)])
    courts = stored.select("location").unionByName(crawled.select("location")).where("location IS NOT NULL").distinct()
    grid = courts.select("location", F.explode(months).alias("window_start"))
    counts = grid.join(per_month(stored, crawled, "stored", "missed"), ["location", "window_start"], "left")
    counts = counts.join(per_month(crawled, stored, "crawled", "added"), ["location", "window_start"], "left")
    return counts.select(
        "location",
        "window_start",
        F.last_day("window_start").alias("window_end"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("stored", "crawled", "missed", "added")],
    )
