"""Page-to-table extraction rules, as Spark expressions over the parse pass.

`docketflow.sources.pages.parse_pages` returns, per page, the raw text nodes
each field selects. Here those become records: node lists are joined with one
space (no nodes gives NULL), labelled values are captured by regex, lawyer
names are title-cased and paired with statuses by position, and alternative
layouts fall back in order. Patterns use `(?Ud)` so that `\\s` covers no-break
spaces and only `\\n` ends a line, as in the crawler that produced the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow import rules
from docketflow.functions.text import title_case, trim_unicode

REMOVED = r"(?Ud)Removed:\s(.*)$"
CREATED = r"(?Ud)Created:\s(.*)$"
RESULT = r"(?Ud)Result:\s(.*)$"
CASE_TYPE = r"(?Ud)Landlord/Tenant - (.*)$"
TIME = r"(?Ud)\((\d*:.*)\)"
OFFICER = r"(?Ud)Officer:?([\s\S]*)\)"


def join_text(nodes) -> Column:
    """Join text nodes with one space, untrimmed; no nodes gives NULL."""
    a = F.col(nodes) if isinstance(nodes, str) else nodes
    return F.when(F.size(a) > 0, F.array_join(a, " "))


def capture(nodes, pattern: str) -> Column:
    """Every capture of `pattern` in every node, joined like `join_text`."""
    a = F.col(nodes) if isinstance(nodes, str) else nodes
    return join_text(F.flatten(F.transform(a, lambda x: F.regexp_extract_all(x, F.lit(pattern), 1))))


def first_capture(text, pattern: str) -> Column:
    """First capture of `pattern` in a text, or NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.get(F.regexp_extract_all(t, F.lit(pattern), 1), 0)


def zip_shortest(a: Column, b: Column) -> Column:
    """Pair two arrays by position, dropping the longer one's surplus."""
    z = F.arrays_zip(a.alias("a"), b.alias("b"))
    return F.slice(z, 1, F.least(F.size(a), F.size(b)))


def distinct_pages(parsed: DataFrame) -> DataFrame:
    """One parsed row per page_ord; redelivered copies of a page are identical."""
    return parsed.dropDuplicates(["page_ord"])


def whole_pages(parsed: DataFrame) -> DataFrame:
    """Pages that arrived whole; a truncated page can hold half a record."""
    return parsed.where(F.col("reason").isNull())


def of_kind(parsed: DataFrame, kind: str) -> DataFrame:
    return parsed.where(F.col("kind") == kind)


# Listings


def extract_case_overviews(parsed: DataFrame) -> DataFrame:
    """One overview per listing row with a link in its first cell; repeats kept."""
    rows = of_kind(parsed, "listing").select("page_ord", "location", F.explode("listing").alias("r"))
    return rows.select(
        "page_ord",
        F.col("r.row_pos").alias("row_pos"),
        join_text("r.link_texts").alias("case_code"),
        join_text("r.c2").alias("style"),
        capture("r.c4d1", CASE_TYPE).alias("case_type"),
        join_text("r.c3d1").alias("date"),
        join_text("r.hrefs").alias("url"),
        join_text("r.c4d2").alias("status"),
        "location",
    )


OVERVIEW_COLUMNS = ["case_code", "style", "case_type", "date", "url", "status", "location"]


def dedupe_case_overviews(overviews: DataFrame) -> DataFrame:
    """One overview per case: the smallest (page_ord, row_pos) wins; empty codes dropped.

    `min` over a struct led by the position is a partial aggregate, so a case
    listed many times is reduced map-side and the result does not depend on
    input order or partitioning.
    """
    keyed = overviews.where(F.col("case_code").isNotNull() & (F.col("case_code") != ""))
    rest = [c for c in OVERVIEW_COLUMNS if c != "case_code"]
    first = keyed.groupBy("case_code").agg(F.min(F.struct("page_ord", "row_pos", *rest)).alias("w"))
    return first.select("case_code", *[F.col(f"w.{c}").alias(c) for c in rest])


# Detail pages


def detect_party_layout(parsed: DataFrame) -> DataFrame:
    """Which table holds the parties: the fifth after a related-cases table, else the fourth."""
    d = of_kind(parsed, "detail")
    has_related = F.coalesce(F.array_contains("related_titles", rules.RELATED_CASES_CAPTION), F.lit(False))
    party_table = F.when(has_related, F.lit(5)).otherwise(F.lit(4))
    return d.select(
        "page_ord",
        "case_code",
        has_related.alias("has_related"),
        party_table.alias("party_table"),
        (party_table + 1).alias("docket_table"),
    )


def extract_case_parties(parsed: DataFrame) -> DataFrame:
    """Defendants, then agents, then plaintiffs of each detail page, numbered per page."""
    d = of_kind(parsed, "detail").select("page_ord", "case_code", F.posexplode("parties").alias("pos", "p"))
    return d.select(
        "page_ord",
        (F.col("pos") + 1).alias("ordinal"),
        "case_code",
        F.col("p.side").alias("party_side"),
        F.col("p.name").alias("name"),
        join_text("p.addr").alias("addr"),
        capture("p.removed", REMOVED).alias("removed"),
        join_text("p.etal").alias("others"),
    )


def _lawyer_pairs(p: Column) -> Column:
    """Active pairs then struck pairs of one party row, as (name, status, striked) structs, names as written."""
    active = zip_shortest(F.concat(p["law_b"], p["law_after"]), p["law_i"])
    struck = zip_shortest(F.concat(p["s_b"], p["s_after"]), p["s_i"])

    def as_row(flag: bool):
        return lambda z: F.struct(
            p["name"].alias("party_name"), z["a"].alias("name"), z["b"].alias("status"), F.lit(flag).alias("striked")
        )

    return F.concat(F.transform(active, as_row(False)), F.transform(struck, as_row(True)))


def extract_lawyers(parsed: DataFrame) -> DataFrame:
    """Lawyer rows of plaintiff and defendant rows in page order, numbered per page."""
    d = of_kind(parsed, "detail").select(
        "page_ord",
        "case_code",
        F.sort_array(F.filter("parties", lambda p: p["lawyer_row"])).alias("rows"),
    )
    lawyers = d.select("page_ord", "case_code", F.flatten(F.transform("rows", _lawyer_pairs)).alias("l"))
    out = lawyers.select("page_ord", "case_code", F.posexplode("l").alias("pos", "x"))
    return out.select(
        "page_ord",
        (F.col("pos") + 1).alias("ordinal"),
        "case_code",
        F.col("x.party_name").alias("party_name"),
        title_case("x.name").alias("name"),
        F.col("x.status").alias("status"),
        F.col("x.striked").alias("striked"),
    )


def extract_judgments(parsed: DataFrame) -> DataFrame:
    """Judgment rows of each docket: type, date, party and the first decision layout present."""
    d = of_kind(parsed, "detail").select("page_ord", "case_code", F.posexplode("judgments").alias("pos", "j"))
    return d.select(
        "page_ord",
        (F.col("pos") + 1).alias("ordinal"),
        "case_code",
        F.col("j.heading").alias("case_type"),
        join_text("j.party").alias("party"),
        F.coalesce("j.dec1", "j.dec2", "j.dec3").alias("decision"),
        join_text("j.th").alias("date"),
    )


def judgment_heading_gap(parsed: DataFrame) -> DataFrame:
    """Per court and judgment type: judgments found, and those whose heading is plain bold text.

    The crawl of 2018 looked for bold headings only and missed those inside a link, so
    its figures compare with `found_2018`, not with `judgments`.
    """
    rows = of_kind(parsed, "detail").select("location", F.explode("judgments").alias("j"))
    return rows.groupBy("location", F.col("j.heading").alias("case_type")).agg(
        F.count(F.lit(1)).alias("judgments"), F.count(F.when(F.col("j.bold_heading"), 1)).alias("found_2018")
    )


def _event_rows(parsed: DataFrame) -> DataFrame:
    d = of_kind(parsed, "detail").select("page_ord", "case_code", F.posexplode("events").alias("pos", "e"))
    return d.withColumn("pos", (F.col("pos") + 1).cast("int"))


def _signed_issued(e: str = "e") -> tuple[Column, Column]:
    label = F.col(f"{e}.label")
    value = join_text(f"{e}.label_values")
    signed = F.coalesce(label.contains("Signed"), F.lit(False))
    issued = ~signed & F.coalesce(label.contains("Issued"), F.lit(False))
    return F.when(signed, value), F.when(issued, value)


def _officer_time(e: str = "e") -> tuple[Column, Column]:
    line = F.coalesce(F.col(f"{e}.line_a"), F.col(f"{e}.line_b"))
    return first_capture(line, TIME), trim_unicode(first_capture(line, OFFICER))


def event_signed_issued_dates(parsed: DataFrame) -> DataFrame:
    """Per docket event: the labelled date routed to signed or issued, and the creation text."""
    signed, issued = _signed_issued()
    return _event_rows(parsed).select(
        "page_ord",
        "pos",
        "case_code",
        signed.alias("signed_date"),
        issued.alias("issued_date"),
        capture("e.created", CREATED).alias("creation_date"),
    )


def event_officer_time(parsed: DataFrame) -> DataFrame:
    """Per docket event: hearing time and judicial officer from the line after the title.

    Both patterns are greedy on purpose, matching the stored tables: one line
    holding time and officer gives a time that runs into the officer clause.
    """
    time, officer = _officer_time()
    return _event_rows(parsed).select("page_ord", "pos", "case_code", time.alias("time"), officer.alias("officer"))


def extract_case_events(parsed: DataFrame) -> DataFrame:
    """Every docket event after the other-events header with all its fields."""
    signed, issued = _signed_issued()
    time, officer = _officer_time()
    return _event_rows(parsed).select(
        "page_ord",
        F.col("pos").alias("ordinal"),
        "case_code",
        join_text("e.th1").alias("date"),
        F.coalesce("e.title_b", "e.title_ba", "e.title_ab").alias("title"),
        issued.alias("issued_date"),
        signed.alias("signed_date"),
        capture("e.created", CREATED).alias("creation_date"),
        join_text("e.status_tbl_all").alias("status_date"),
        F.coalesce("e.status_div", "e.status_tbl").alias("status"),
        officer.alias("officer"),
        time.alias("time"),
        capture("e.after_table", RESULT).alias("result"),
        join_text("e.links").alias("link"),
        join_text("e.canceled").alias("canceled"),
    )


def first_document_links(parsed: DataFrame) -> DataFrame:
    """The first document link of each docket; pages without one give no row."""
    d = of_kind(parsed, "detail").where(F.size("docket_links") > 0)
    return d.select("page_ord", "case_code", F.get("docket_links", 0).alias("url"))


def complaint_file_links(parsed: DataFrame, base_url: str = rules.PORTAL_BASE_URL) -> DataFrame:
    """Absolute URLs of index links whose text contains 'Complaint' (case-sensitive)."""
    d = of_kind(parsed, "documents")
    kept = F.filter("index_links", lambda x: F.coalesce(x["text"].contains("Complaint"), F.lit(False)))
    return d.select("page_ord", "case_code", F.transform(kept, lambda x: F.concat(F.lit(base_url), x["href"])).alias("file_urls"))


def explode_files(links: DataFrame, files: DataFrame) -> DataFrame:
    """Pair each complaint link (with its 1-based position) with stored files of that URL."""
    l = links.select("page_ord", "case_code", F.posexplode("file_urls").alias("pos", "url")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )
    f = files.select("url", "path", F.col("id").alias("file_id"))
    return l.join(f, "url").select("page_ord", "pos", "case_code", "url", "path", "file_id")


# Page checks, on the raw HTML without parsing


def page_parse_errors(pages: DataFrame) -> DataFrame:
    """Pages that are empty, truncated (no closing html tag) or, for listings and details, table-less."""
    html = F.col("html")
    empty = F.coalesce(F.trim(F.regexp_replace(html, r"(?U)\s+", "")) == "", F.lit(True))
    truncated = ~F.coalesce(F.lower(html).contains("</html>"), F.lit(False))
    no_table = F.col("kind").isin("listing", "detail") & ~F.coalesce(F.lower(html).contains("<table"), F.lit(False))
    reason = F.when(empty, "empty").when(truncated, "truncated").when(no_table, "no_table")
    # The reason is computed where the page is read; only the small result is de-duplicated.
    d = pages.select("page_ord", "kind", "case_code", reason.alias("reason")).where(F.col("reason").isNotNull())
    return d.dropDuplicates(["page_ord"])


def cases_to_refetch(overviews: DataFrame, pages: DataFrame) -> DataFrame:
    """Listed cases with no complete detail page: 'missing' without any, else 'broken'.

    `overviews` are the extracted listing rows (with page_ord and row_pos).
    """
    first = (
        overviews.where(F.col("case_code").isNotNull())
        .groupBy("case_code")
        .agg(F.min(F.struct("page_ord", "row_pos", "url")).alias("w"))
        .select("case_code", F.col("w.url").alias("url"))
    )
    complete = F.coalesce(F.lower("html").contains("</html>"), F.lit(False))
    details = (
        pages.where(F.col("kind") == "detail")
        .groupBy("case_code")
        .agg(F.max(complete.cast("int")).alias("ok"))
    )
    return (
        first.join(details, "case_code", "left")
        .where(F.coalesce(F.col("ok"), F.lit(0)) == 0)
        .select("case_code", "url", F.when(F.col("ok").isNull(), "missing").otherwise("broken").alias("reason"))
    )
