"""Ready-to-run jobs: each takes a session and a store folder and returns a DataFrame.

These read the stored tables (latest snapshot unless a job says otherwise),
apply the library's operators with their default rules, and return the result
lazily. They are the functions a scheduler or notebook calls; the operators
themselves take DataFrames and can be reused on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import rules, schemas
from docketflow.operators import documents as dc
from docketflow.operators import events as ev
from docketflow.operators import extract as ex
from docketflow.operators import history as hs
from docketflow.operators import judgments as jd
from docketflow.operators import parties as pt
from docketflow.operators import snapshots as sn
from docketflow.plans import case_flow as cf
from docketflow.plans import flat_file as ff
from docketflow.plans import jobs as jb
from docketflow.plans import reports as rp
from docketflow.sources import pages as pg
from docketflow.sources import sinks
from docketflow.session import output_dir
from docketflow.sources import tables as tb


def _latest(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return tb.read_case_tables(spark, root, tables=names)


def _pair(spark: SparkSession, root: str, table: str) -> tuple[DataFrame, DataFrame]:
    """This week's and last week's rows; with a single snapshot stored, last week is empty."""
    cur, prev = tb.resolve_snapshots(spark, root)
    current = tb.read_table(spark, root, table, cur)
    if prev is None:
        return current, current.where(F.lit(False))
    return current, tb.read_table(spark, root, table, prev)


# Party and lawyer summaries


def defendant_info(spark: SparkSession, root: str) -> DataFrame:
    """Per case, defendant names in row order (repeats kept) and distinct addresses, each joined by '; '."""
    return pt.defendant_info(_latest(spark, root, "case_parties")["case_parties"])


def agent_names(spark: SparkSession, root: str) -> DataFrame:
    """Per case, agent names in row order, repeats kept, joined by '; '."""
    return pt.agent_names(_latest(spark, root, "case_parties")["case_parties"])


def plaintiff_names(spark: SparkSession, root: str) -> DataFrame:
    """Per case, plaintiff names in row order, repeats kept, joined by '; '."""
    return pt.plaintiff_names(_latest(spark, root, "case_parties")["case_parties"])


def lawyers_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Each lawyer row with the side of every party row it names (NULL side when it names none)."""
    t = _latest(spark, root, "case_parties", "lawyers")
    return pt.lawyers_by_party(t["case_parties"], t["lawyers"])


def tenant_lawyers(spark: SparkSession, root: str) -> DataFrame:
    """Per case, the distinct represented defendants and their distinct lawyers."""
    t = _latest(spark, root, "case_parties", "lawyers")
    return pt.side_lawyers(t["case_parties"], t["lawyers"], "Defendant")


def landlord_lawyers(spark: SparkSession, root: str) -> DataFrame:
    """Per case, the distinct represented plaintiffs and their distinct lawyers."""
    t = _latest(spark, root, "case_parties", "lawyers")
    return pt.side_lawyers(t["case_parties"], t["lawyers"], "Plaintiff")


# Judgments


def effective_judgments(spark: SparkSession, root: str) -> DataFrame:
    """Judgments that still stand (no supplemental, vacated or set-aside ones), dates parsed."""
    j = _latest(spark, root, "judgments")["judgments"]
    return jd.effective_judgments(j).select("id", "filing_year", "case_code", "case_type", "party", "decision", "date")


def latest_judgments(spark: SparkSession, root: str) -> DataFrame:
    """Per case, every standing judgment on its latest date; cases with an undated one give none."""
    return jd.latest_judgments(effective_judgments(spark, root))


def final_judgment(spark: SparkSession, root: str) -> DataFrame:
    """Per case, the count, distinct types, joined types and date of its latest standing judgments."""
    return jd.final_judgment_summary(_latest(spark, root, "judgments")["judgments"])


def lien_flag(spark: SparkSession, root: str) -> DataFrame:
    """Per case with judgments, whether any creates a lien and was not vacated."""
    return jd.lien_flag(_latest(spark, root, "judgments")["judgments"])


def judgment_flags_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Per case, the older any-judgment general, lien and dismissal flags."""
    return jd.judgment_flags_legacy(_latest(spark, root, "judgments")["judgments"])


def judgment_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Judgment rows per case and judgment type."""
    return jd.judgment_type_counts(_latest(spark, root, "judgments")["judgments"])


def judgment_location(spark: SparkSession, root: str) -> DataFrame:
    """Each judgment row with its case's court."""
    t = _latest(spark, root, "judgments", "case_overviews")
    return jd.with_location(t["judgments"], t["case_overviews"]).select(
        "id", "filing_year", "case_code", "case_type", "party", "decision", "date", "location"
    )


def union_filing_years(spark: SparkSession, root: str) -> DataFrame:
    """Judgments of the latest snapshot for 2020-2022, tagged with the position of their filing year."""
    return tb.union_filing_years(spark, root, "judgments")


# Events


def fta_cases(spark: SparkSession, root: str) -> DataFrame:
    """Cases with a hearing result of exactly 'FTA - Default' or 'Failure to Appear'."""
    return ev.fta_cases(_latest(spark, root, "case_events")["case_events"])


def fta_default_cases(spark: SparkSession, root: str) -> DataFrame:
    """Cases with a hearing result of exactly 'FTA - Default'."""
    return ev.fta_default_cases(_latest(spark, root, "case_events")["case_events"])


def fta_first_hearing(spark: SparkSession, root: str) -> DataFrame:
    """Per case, the first hearing in docket order and whether its result was a failure to appear."""
    return ev.fta_first_hearing(_latest(spark, root, "case_events")["case_events"])


def first_appearance_flag(spark: SparkSession, root: str) -> DataFrame:
    """Per case with events, whether a first-appearance hearing is dated before the cutoff."""
    return ev.first_appearance_flag(_latest(spark, root, "case_events")["case_events"])


def writ_flag(spark: SparkSession, root: str) -> DataFrame:
    """Per case with events, whether any title mentions a writ."""
    return ev.writ_flag(_latest(spark, root, "case_events")["case_events"])


def _evidence_union(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = _latest(spark, root, "case_events", "judgments")
    return ev.event_evidence(t["case_events"]), jd.judgment_evidence(t["judgments"])


def stipulation_flag(spark: SparkSession, root: str) -> DataFrame:
    """Per case in events or judgments, whether a stipulation or non-compliance shows up."""
    e, j = _evidence_union(spark, root)
    return e.select("case_code", "SA_e").join(j.select("case_code", "SA_j"), "case_code", "full").select(
        "case_code", F.greatest(F.coalesce("SA_e", F.lit(0)), F.coalesce("SA_j", F.lit(0))).alias("SA")
    )


def default_flag(spark: SparkSession, root: str) -> DataFrame:
    """Per case in events or judgments, whether a failure to appear or a default shows up."""
    e, j = _evidence_union(spark, root)
    return e.select("case_code", "Default_e").join(j.select("case_code", "Default_j"), "case_code", "full").select(
        "case_code",
        F.greatest(F.coalesce("Default_e", F.lit(0)), F.coalesce("Default_j", F.lit(0))).alias("Default"),
    )


def hearing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per case, hearings held, canceled and missed, and the first hearing date."""
    return ev.hearing_summary(_latest(spark, root, "case_events")["case_events"])


def officer_hearing_load(spark: SparkSession, root: str) -> DataFrame:
    """Hearings and failures to appear per judicial officer and month."""
    return ev.officer_hearing_load(_latest(spark, root, "case_events")["case_events"])


def row_ordinals(spark: SparkSession, root: str) -> DataFrame:
    """Position of each docket event within its case, in emission order."""
    return ev.row_ordinals(_latest(spark, root, "case_events")["case_events"])


def read_case_table(spark: SparkSession, root: str) -> DataFrame:
    """Docket events of the latest snapshot, all filing years, with their declared types."""
    return tb.read_table(spark, root, "case_events")


# Overviews and flat files


def moratorium_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per overview, the parsed filing date and the statewide and Multnomah moratorium flags."""
    c = _latest(spark, root, "case_overviews")["case_overviews"]
    return ff.moratorium_flags(c).select(
        "case_code", "filing_year", "location", "date", "Oregon_Moratorium", "Multnomah_Moratorium"
    )


def case_search(spark: SparkSession, root: str) -> DataFrame:
    """Cases numbered 22LT filed during 2022, as the court portal search finds them."""
    return rp.case_search(_latest(spark, root, "case_overviews")["case_overviews"])


def overview_with_defendants(spark: SparkSession, root: str) -> DataFrame:
    """Overview columns, caption newlines as spaces, with defendant names and addresses."""
    return ff.overview_with_defendants(_latest(spark, root, "case_overviews", "case_parties"))


def base_flat_file(spark: SparkSession, root: str) -> DataFrame:
    """The 17-column one-row-per-case flat file of the latest snapshot."""
    return ff.base_flat_file(_latest(spark, root, "case_overviews", "case_parties", "lawyers"))


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return ff.flat_file(_latest(spark, root, *schemas.MERGED_TABLES))


def flat_file(spark: SparkSession, root: str) -> DataFrame:
    """The 32-column one-row-per-case flat file of the latest snapshot."""
    return _flat(spark, root)


def flat_file_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The older 24-column flat file with any-judgment and failure-to-appear flags."""
    return ff.flat_file_legacy(_latest(spark, root, *schemas.MERGED_TABLES))


def case_outcome_status(spark: SparkSession, root: str) -> DataFrame:
    """Per flat-file case, the final-judgment label and the outcome and status flags."""
    return ff.case_outcome_status(_latest(spark, root, "case_overviews", "case_parties", "lawyers", "judgments"))


def days_to_judgment(spark: SparkSession, root: str) -> DataFrame:
    """Per case with a filing date and a final judgment, the days between them."""
    return ff.days_to_judgment(_latest(spark, root, "case_overviews", "judgments"))


# Reports


def county_summary(spark: SparkSession, root: str) -> DataFrame:
    """County report: per court and statewide, filings and outcomes since 2022 with demographics."""
    return rp.county_summary(_flat(spark, root), tb.read_dimension(spark, root, "demographics"))


def weekly_judgments(spark: SparkSession, root: str) -> DataFrame:
    """Weekly judgment counts for the default court; the pivoted report is written under the snapshot date."""
    snapshot = tb.latest_snapshot(spark, root)
    t = tb.read_case_tables(spark, root, snapshot, ("judgments", "case_overviews"))
    folder = f"{output_dir(spark, 'weekly_judgments')}/{snapshot.isoformat()}"
    counts = rp.weekly_judgments(t["judgments"], t["case_overviews"])
    counts = jb.stage(spark, {"counts": counts}, f"{folder}-staged")["counts"]
    sinks.export_csv(rp.weekly_pivot(counts).coalesce(1), folder, null="")
    return counts


def weekly_judgment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Judgments per court, Sunday-start week and type since 2022."""
    t = _latest(spark, root, "judgments", "case_overviews")
    return rp.weekly_judgment_counts(t["judgments"], t["case_overviews"])


def weekly_judgment_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The Multnomah weekly report, one column per judgment type."""
    t = _latest(spark, root, "judgments", "case_overviews")
    return rp.weekly_pivot(rp.weekly_judgments(t["judgments"], t["case_overviews"]))


def monthly_filings(spark: SparkSession, root: str) -> DataFrame:
    """Filings, eviction judgments and dismissals per court and filing month."""
    return rp.monthly_filings(_flat(spark, root))


def zip_filings(spark: SparkSession, root: str) -> DataFrame:
    """Filings, eviction judgments and tenant representation per court and defendant zip since 2022."""
    return rp.zip_filings(_flat(spark, root))


def outcomes_by_representation(spark: SparkSession, root: str) -> DataFrame:
    """Cases per court by tenant and landlord representation and final outcome since 2022."""
    return rp.outcomes_by_representation(_flat(spark, root))


def plaintiff_filing_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 20 plaintiffs with the most filings since 2022."""
    return rp.plaintiff_filing_ranking(_flat(spark, root))


def filing_windows(spark: SparkSession, root: str) -> DataFrame:
    """Filings per court and 15-day search window of 2020-2022, empty windows included."""
    return rp.filing_windows(_latest(spark, root, "case_overviews")["case_overviews"])


def repeat_eviction_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Defendant addresses named in two or more cases, with the filing range."""
    t = _latest(spark, root, "case_parties", "case_overviews")
    return rp.repeat_eviction_addresses(t["case_parties"], t["case_overviews"])


def approx_distinct_defendants_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct defendant names per court since 2022."""
    t = _latest(spark, root, "case_parties", "case_overviews")
    return rp.approx_distinct_defendants(t["case_parties"], t["case_overviews"])


def approx_median_days_to_judgment(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of days to final judgment per court."""
    return rp.approx_days_quantiles(days_to_judgment(spark, root))


def upcoming_court_dates(spark: SparkSession, root: str) -> DataFrame:
    """Court dates still ahead of the latest snapshot, with tenants and whether they have a lawyer."""
    snapshot = tb.latest_snapshot(spark, root)
    t = tb.read_case_tables(spark, root, snapshot, ("case_overviews", "case_parties", "lawyers", "case_events"))
    return rp.upcoming_court_dates(t["case_events"], ff.base_flat_file(t), snapshot).select(
        "case_code", "court_date", "time", "title", "officer", "location", "defendant_names", "defendant_addr",
        "tenant_has_lawyer",
    )


def lawyer_caseloads(spark: SparkSession, root: str) -> DataFrame:
    """Per lawyer and side, cases since 2022, courts and eviction judgments."""
    t = _latest(spark, root, *schemas.MERGED_TABLES)
    return rp.lawyer_caseloads(ff.flat_file(t), t["case_parties"], t["lawyers"])


def monthly_search_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per court and month of 2020-2022, cases stored and cases the crawl listed, failed searches included."""
    listed = ex.extract_case_overviews(ex.whole_pages(_parsed(spark, root, "listing", once=False)))
    crawled = jb.stage(spark, {"listed": ex.dedupe_case_overviews(listed)}, output_dir(spark, "search_coverage"))["listed"]
    return rp.monthly_search_coverage(_latest(spark, root, "case_overviews")["case_overviews"], crawled)


# Snapshots


def carry_forward_overviews(spark: SparkSession, root: str) -> DataFrame:
    """This week's overviews plus last week's for cases missing now."""
    return sn.carry_forward(*_pair(spark, root, "case_overviews"))


def carry_forward_parties(spark: SparkSession, root: str) -> DataFrame:
    """This week's party rows plus last week's rows of cases with none now."""
    return sn.carry_forward(*_pair(spark, root, "case_parties"))


def carry_forward_lawyers(spark: SparkSession, root: str) -> DataFrame:
    """This week's lawyer rows plus last week's rows of cases with none now."""
    return sn.carry_forward(*_pair(spark, root, "lawyers"))


def carry_forward_judgments(spark: SparkSession, root: str) -> DataFrame:
    """This week's judgments plus last week's of cases with none now."""
    return sn.carry_forward(*_pair(spark, root, "judgments"))


def carry_forward_events(spark: SparkSession, root: str) -> DataFrame:
    """This week's docket events plus last week's of cases with none now."""
    return sn.carry_forward(*_pair(spark, root, "case_events"))


def missing_cases(spark: SparkSession, root: str) -> DataFrame:
    """Last week's overviews whose case is absent this week."""
    return sn.missing_cases(*_pair(spark, root, "case_overviews"))


def status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cases in both weeks whose status changed."""
    return sn.status_changes(*_pair(spark, root, "case_overviews"))


def carry_forward_chain(spark: SparkSession, root: str) -> DataFrame:
    """The overview state after folding the weekly merge over every stored snapshot."""
    return sn.carry_forward_chain(tb.read_raw(spark, root, "case_overviews"))


def weekly_outcome_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cases whose status or final-judgment label changed between the two latest weeks."""
    cur, prev = tb.resolve_snapshots(spark, root)
    names = ("case_overviews", "case_parties", "lawyers", "judgments")
    new = ff.case_outcome_status(tb.read_case_tables(spark, root, cur, names))
    old = ff.case_outcome_status(tb.read_case_tables(spark, root, prev or cur, names))
    if prev is None:
        old = old.where(F.lit(False))
    o = old.select("case_code", F.col("status").alias("old_status"), F.col("judgment").alias("old_judgment"))
    n = new.select("case_code", F.col("status").alias("new_status"), F.col("judgment").alias("new_judgment"))
    changed = ~F.col("old_status").eqNullSafe(F.col("new_status")) | ~F.col("old_judgment").eqNullSafe(
        F.col("new_judgment")
    )
    return o.join(n, "case_code").where(changed).select(
        "case_code", "old_status", "new_status", "old_judgment", "new_judgment"
    )


# Court pages


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return pg.read_pages(spark, tb.table_path(root, "court_pages"))


def _parsed(spark: SparkSession, root: str, *kinds: str, once: bool = True) -> DataFrame:
    """Parsed pages, only of the given kinds (the filter reaches the Parquet scan).

    With `once`, redelivered copies of a page are dropped (one shuffle of the
    parsed rows); jobs that reduce by case with a minimum over (page, row)
    are unaffected by identical copies and skip it.
    """
    pages = _pages(spark, root)
    if kinds:
        pages = pages.where(F.col("kind").isin(list(kinds)))
    parsed = pg.parse_pages(pages)
    return ex.distinct_pages(parsed) if once else parsed


def extract_case_overviews(spark: SparkSession, root: str) -> DataFrame:
    """One overview per listing row that links to a case, repeats kept."""
    return ex.extract_case_overviews(_parsed(spark, root, "listing"))


def dedupe_case_overviews(spark: SparkSession, root: str) -> DataFrame:
    """One overview per listed case, the first listing winning."""
    return ex.dedupe_case_overviews(ex.extract_case_overviews(_parsed(spark, root, "listing", once=False)))


def detect_party_layout(spark: SparkSession, root: str) -> DataFrame:
    """Per case page, which table holds the parties and which the docket."""
    return ex.detect_party_layout(_parsed(spark, root, "detail"))


def extract_case_parties(spark: SparkSession, root: str) -> DataFrame:
    """Party rows of each case page with address, removal date and et-al marker."""
    return ex.extract_case_parties(_parsed(spark, root, "detail"))


def extract_lawyers(spark: SparkSession, root: str) -> DataFrame:
    """Lawyer rows of each case page, names title-cased and paired with statuses."""
    return ex.extract_lawyers(_parsed(spark, root, "detail"))


def extract_judgments(spark: SparkSession, root: str) -> DataFrame:
    """Judgment rows of each case page's docket with type, party, decision and date."""
    return ex.extract_judgments(_parsed(spark, root, "detail"))


def judgment_heading_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per court and judgment type, how many judgments the narrower heading rule of 2018 finds."""
    return ex.judgment_heading_gap(_parsed(spark, root, "detail"))


def extract_case_events(spark: SparkSession, root: str) -> DataFrame:
    """Docket events of each case page with every field of the event table."""
    return ex.extract_case_events(_parsed(spark, root, "detail"))


def event_signed_issued_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per docket event, the signed or issued date and the creation time text."""
    return ex.event_signed_issued_dates(_parsed(spark, root, "detail"))


def event_officer_time(spark: SparkSession, root: str) -> DataFrame:
    """Per docket event, the hearing time and judicial officer."""
    return ex.event_officer_time(_parsed(spark, root, "detail"))


def first_document_links(spark: SparkSession, root: str) -> DataFrame:
    """Per case page, the first document link of the docket."""
    return ex.first_document_links(_parsed(spark, root, "detail"))


def complaint_file_links(spark: SparkSession, root: str) -> DataFrame:
    """Per document index page, absolute URLs of the complaint links."""
    return ex.complaint_file_links(_parsed(spark, root, "documents"))


def explode_files(spark: SparkSession, root: str) -> DataFrame:
    """Each complaint link paired with the stored file rows of that URL."""
    files = tb.read_table(spark, root, "files")
    return ex.explode_files(ex.complaint_file_links(_parsed(spark, root, "documents")), files)


def page_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    """Pages that are empty, truncated or lack their tables."""
    return ex.page_parse_errors(_pages(spark, root))


def cases_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Listed cases whose case page is missing or broken, for a restarted crawl."""
    return ex.cases_to_refetch(ex.extract_case_overviews(_parsed(spark, root, "listing", once=False)), _pages(spark, root))


# Stored documents


def case_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored complaint documents named by case; also written grouped by case."""
    docs = dc.documents_by_case(tb.read_table(spark, root, "files"), tb.read_dimension(spark, root, "blobs"))
    target = f"{output_dir(spark, 'case_documents')}/{tb.latest_snapshot(spark, root)}"
    dc.write_documents_by_case(docs, target)
    return spark.read.schema(docs.schema).parquet(target)


def document_types(spark: SparkSession, root: str) -> DataFrame:
    """Each stored document tagged with the file type of its leading bytes."""
    return dc.tag_types(tb.read_dimension(spark, root, "blobs"), tb.read_dimension(spark, root, "file_signatures"))


def document_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents and bytes per detected file type."""
    return dc.type_counts(tb.read_dimension(spark, root, "blobs"), tb.read_dimension(spark, root, "file_signatures"))


def documents_without_content(spark: SparkSession, root: str) -> DataFrame:
    """File rows whose download failed or whose bytes are missing."""
    return dc.documents_without_content(tb.read_table(spark, root, "files"), tb.read_dimension(spark, root, "blobs"))


# Whole jobs that write their outputs


def write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Store the latest snapshot's six tables, replacing that snapshot; report the stored rows."""
    snapshot = tb.latest_snapshot(spark, root)
    tables = tb.read_case_tables(spark, root, snapshot)
    return jb.write_snapshot(spark, tables, output_dir(spark, "snapshot_store"), snapshot)


def csv_export_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export the latest party rows as CSV and read them back as next week's merge will."""
    snapshot = tb.latest_snapshot(spark, root)
    parties = tb.read_table(spark, root, "case_parties", snapshot).drop("snapshot_date")
    folder = f"{output_dir(spark, 'csv_exports')}/{snapshot.isoformat()}/case_parties"
    ddl = f"{schemas.CASE_PARTIES}, filing_year INT"
    return jb.csv_round_trip(spark, parties, folder, ddl)


def typed_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the flat file and six tables as Parquet and check each reads back unchanged."""
    snapshot = tb.latest_snapshot(spark, root)
    tables = tb.read_case_tables(spark, root, snapshot)
    flat = ff.flat_file(tables)
    out = {"flat_file": flat, **tables}
    return jb.typed_export(spark, out, f"{output_dir(spark, 'typed_exports')}/{snapshot.isoformat()}")


def snapshot_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, orphans, bad dates and repeats per table and snapshot; also written out."""
    report = jb.snapshot_quality_report(spark, root)
    folder = output_dir(spark, "quality")
    report.write.mode("overwrite").partitionBy("snapshot_date").parquet(folder)
    return spark.read.schema(report.schema).parquet(folder).select(*report.columns)


def weekly_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the two latest weeks for five tables, store and export them; report row counts."""
    return jb.weekly_snapshot_merge(spark, root, output_dir(spark, "weekly_merge"))


def weekly_flat_file_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The weekly analysis: merge, flat file, CSV exports and reports; returns the flat file."""
    return jb.weekly_flat_file_refresh(spark, root, output_dir(spark, "weekly_refresh"))


def legacy_flat_file_export(spark: SparkSession, root: str) -> DataFrame:
    """The older export: stacked yearly tables and the legacy flat file as CSV and Parquet."""
    return jb.legacy_flat_file_export(spark, root, output_dir(spark, "legacy_export"))


def ingest_court_pages(spark: SparkSession, root: str) -> DataFrame:
    """Turn the crawl's pages into a new snapshot of the six tables; returns the overviews."""
    return jb.ingest_court_pages(spark, _pages(spark, root), output_dir(spark, "crawl"))


def crawl_to_flat_file(spark: SparkSession, root: str) -> DataFrame:
    """The whole run: crawl pages to a snapshot, missed cases carried over, flat file and reports written."""
    return jb.crawl_to_flat_file(spark, root, _pages(spark, root), output_dir(spark, "crawl_analysis"))


# Building blocks of the jobs above, runnable on their own


def page_scan(spark: SparkSession, root: str) -> DataFrame:
    """Archived pages with their declared schema."""
    return _pages(spark, root)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Overviews of the latest snapshot, with the declared schema."""
    return tb.read_table(spark, root, "case_overviews")


def dimension_scan(spark: SparkSession, root: str) -> DataFrame:
    """County demographics with the declared schema."""
    return tb.read_dimension(spark, root, "demographics")


def snapshot_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Last week's overviews as an older CSV export holds them, read back for the merge.

    The previous snapshot is exported with a leading row-label column, as the
    earlier exports were written, and read back with that column dropped, text
    trimmed and empty or `NA` values as NULL.
    """
    cur, prev = tb.resolve_snapshots(spark, root)
    rows = tb.read_table(spark, root, "case_overviews", prev or cur).drop("snapshot_date")
    folder = f"{output_dir(spark, 'csv_snapshots')}/{(prev or cur).isoformat()}/case_overviews"
    sinks.export_csv(rows, folder, row_labels=True)
    return sinks.read_csv_export(spark, folder, f"{schemas.CASE_OVERVIEWS}, filing_year INT", row_numbers=True)


def route_records(spark: SparkSession, root: str) -> DataFrame:
    """Rows each case table receives from the parsed crawl."""
    parsed = jb.stage(spark, {"parsed": _parsed(spark, root)}, output_dir(spark, "routed_pages"))["parsed"]
    tables = jb.pages_to_tables(parsed)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parties_by_side(spark: SparkSession, root: str) -> DataFrame:
    """Defendant rows of the latest snapshot (exact side match)."""
    return pt.by_side(_latest(spark, root, "case_parties")["case_parties"], "Defendant")


def moratorium_flags_open(spark: SparkSession, root: str) -> DataFrame:
    """Moratorium flags with open-ended periods, as the older flat file has them."""
    c = _latest(spark, root, "case_overviews")["case_overviews"]
    state = (rules.STATE_MORATORIUM[0], None)
    county = (rules.MULTNOMAH_MORATORIUM[0], None)
    return ff.moratorium_flags(c, state, county).select(
        "case_code", "filing_year", "location", "date", "Oregon_Moratorium", "Multnomah_Moratorium"
    )


def presence_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per flat-file case: whether a landlord lawyer, a tenant lawyer and an agent are named."""
    return _flat(spark, root).select("case_code", "landlord_has_lawyer", "tenant_has_lawyer", "AGENT")


def county_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per court since 2022: filings, dismissals, eviction judgments, open cases, representation."""
    return rp.county_counts(_flat(spark, root))


def evidence_union(spark: SparkSession, root: str) -> DataFrame:
    """Cases found in the docket events or the judgments of the latest snapshot."""
    t = _latest(spark, root, "case_events", "judgments")
    return t["case_events"].select("case_code").union(t["judgments"].select("case_code")).distinct()


def representation_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Representation shares and eviction rates with and without a tenant lawyer, per court and quarter."""
    return rp.representation_by_quarter(_flat(spark, root))


def default_judgment_share(spark: SparkSession, root: str) -> DataFrame:
    """Eviction judgments per court and filing month and the share that followed a default."""
    return rp.default_judgment_share(_flat(spark, root))


# Case flow and history


def case_history(spark: SparkSession, root: str) -> DataFrame:
    """All weekly snapshots as one history of each case's listing.

    The history of the earlier weeks is written as a table, and the newest week is added to it.
    """
    weeks = tb.snapshot_dates(spark, root)
    snapshots = tb.read_raw(spark, root, "case_overviews")
    folder = output_dir(spark, "case_history")
    earlier = weeks[:-1] or weeks
    hs.write_history(hs.case_history(snapshots.where(F.col("snapshot_date") <= earlier[-1]), earlier), folder, earlier[-1])
    if len(weeks) > 1:
        hs.add_week(spark, folder, snapshots.where(F.col("snapshot_date") == weeks[-1]), weeks[-1])
    return hs.read_history(spark, folder, weeks[-1])


def undecided_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per court, the share of cases still undecided after each number of days."""
    return cf.undecided_share_by_day(_latest(spark, root, "case_overviews", "judgments"), tb.latest_snapshot(spark, root))


def eviction_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per court, cases that reach each step of an eviction since 2022, and the median days between steps."""
    return cf.eviction_timeline(_latest(spark, root, "case_overviews", "judgments", "case_events"), tb.latest_snapshot(spark, root))


def officer_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Per court and judicial officer, cases decided and how many ended in eviction or dismissal."""
    return cf.officer_decisions(_latest(spark, root, "case_overviews", "case_parties", "judgments", "case_events"))
