"""Whole jobs: ingesting a crawl, the weekly merge and refresh, exports and checks.

Each job reads, computes, writes its outputs under a dated folder and returns
a DataFrame. Outputs are written with overwrite, so rerunning a job for the
same date replaces its files. Large intermediate results that several outputs
share (the merged tables, the flat file) are written once and read back, which
also cuts the lineage the outputs depend on.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import rules, schemas
from docketflow.functions.dates import parse_date
from docketflow.functions.rows import row_hashes
from docketflow.operators import extract as ex
from docketflow.operators.positions import number_within
from docketflow.operators import snapshots as sn
from docketflow.plans import flat_file as ff
from docketflow.plans import reports as rp
from docketflow.sources import pages as pg
from docketflow.sources import sinks
from docketflow.sources import tables as tb


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table once and read it back, so several outputs share one computation.

    The read-back frames have no lineage to the inputs, so a lost executor
    recomputes from the staged files, not from the whole job.
    """
    out = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.schema(df.schema).parquet(path)
    return out


def _csv_task(df: DataFrame, folder: str):
    return lambda: sinks.export_csv(df, folder)


# Snapshot store


def write_snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], store: str, snapshot: _dt.date) -> DataFrame:
    """Replace one snapshot of the case tables in a store; report what it now holds."""
    sinks.write_snapshot(tables, store, snapshot)
    return sinks.stored_counts(spark, store, list(tables), snapshot)


# Exports


def csv_round_trip(spark: SparkSession, df: DataFrame, folder: str, ddl: str) -> DataFrame:
    """Export as CSV and read it back as the next weekly merge will."""
    sinks.export_csv(df, folder)
    return sinks.read_csv_export(spark, folder, ddl)


def typed_export(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each table as Parquet, read it back, and check it is unchanged.

    Tables are computed once, to a staged copy that the export is written from and
    compared with.
    """
    rows = []
    for name, df in stage(spark, tables, f"{folder.rstrip('/')}/staged").items():
        path = f"{folder.rstrip('/')}/{name}"
        sinks.export_parquet(df, path)
        back = spark.read.parquet(path)
        rows.append((name, back.count(), sinks.same_rows(df, back)))
    return spark.createDataFrame(rows, "table_name STRING, rows BIGINT, identical BOOLEAN")


# Validation


def snapshot_quality_report(spark: SparkSession, root: str, tables: Sequence[str] = schemas.CASE_TABLES) -> DataFrame:
    """Per table and snapshot: rows, orphan child rows, unparseable dates, repeated content.

    Orphans have no overview of the same snapshot. Repeats are rows minus
    distinct rows ignoring `id`. Each table is read once: rows are first
    reduced to distinct content with a count, where two hashes stand for the
    content, and the orphan and date checks run on the reduced rows.
    """
    overview_keys = (
        tb.read_raw(spark, root, "case_overviews").select("snapshot_date", "case_code").distinct().withColumn("_ov", F.lit(1))
    )
    parts = []
    for t in tables:
        df = tb.read_raw(spark, root, t)
        content = [c for c in df.columns if c != "id"]
        bad = parse_date("date").isNull() if "date" in content and t != "files" else F.lit(False)
        hashes = [h.alias(n) for h, n in zip(row_hashes(content), ("_h", "_g"), strict=True)]
        rows = df.select("snapshot_date", "case_code", bad.alias("_unread"), *hashes)
        distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_c"))
        # One row per case meets the overviews, however many rows the case has.
        cases = distinct.groupBy("snapshot_date", "case_code").agg(
            F.sum("_c").alias("_c"),
            F.sum(F.when(F.col("_unread"), F.col("_c")).otherwise(0)).alias("_bad"),
            F.count(F.lit(1)).alias("_d"),
        )
        if t == "case_overviews":
            orphan = F.lit(False)
        else:
            cases = cases.join(overview_keys, ["snapshot_date", "case_code"], "left")
            orphan = F.col("_ov").isNull()
        parts.append(
            cases.groupBy("snapshot_date").agg(
                F.sum("_c").alias("n_rows"),
                F.sum(F.when(orphan, F.col("_c")).otherwise(0)).alias("n_orphans"),
                F.sum("_bad").alias("n_bad_dates"),
                F.sum("_d").alias("_d"),
            ).select(
                F.lit(t).alias("table_name"),
                "snapshot_date",
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.col("n_orphans").cast("bigint").alias("n_orphans"),
                F.col("n_bad_dates").cast("bigint").alias("n_bad_dates"),
                (F.col("n_rows") - F.col("_d")).cast("bigint").alias("n_repeated"),
            )
        )
    return _union_all(parts)


# Weekly merge and refresh


def merge_snapshots(
    spark: SparkSession,
    root: str,
    current: _dt.date | None = None,
    previous: _dt.date | None = None,
    tables: Sequence[str] = schemas.MERGED_TABLES,
) -> tuple[dict[str, DataFrame], _dt.date]:
    """Carry forward each table from the previous snapshot; rows get `source_rank` (0 current, 1 carried)."""
    cur, prev = tb.resolve_snapshots(spark, root, current, previous)
    merged = {}
    for t in tables:
        now = tb.read_table(spark, root, t, cur)
        if prev is None:
            merged[t] = now.withColumn("source_rank", F.lit(0))
        else:
            merged[t] = sn.carry_forward_ranked(now, tb.read_table(spark, root, t, prev))
    return merged, cur


def weekly_snapshot_merge(
    spark: SparkSession,
    root: str,
    out: str,
    current: _dt.date | None = None,
    previous: _dt.date | None = None,
) -> DataFrame:
    """Merge five tables, store them under the current date, export CSV for next week, report counts."""
    merged, cur = merge_snapshots(spark, root, current, previous)
    merged = stage(spark, merged, f"{out.rstrip('/')}/staged/{cur.isoformat()}")
    store = f"{out.rstrip('/')}/store"
    sinks.write_snapshot(merged, store, cur)
    sinks.run_together(
        [
            _csv_task(df.drop("source_rank", "snapshot_date"), f"{out.rstrip('/')}/csv/{cur.isoformat()}/{t}")
            for t, df in merged.items()
        ]
    )
    parts = [
        df.agg(
            F.count(F.when(F.col("source_rank") == 0, 1)).alias("current_rows"),
            F.count(F.when(F.col("source_rank") == 1, 1)).alias("carried_rows"),
        ).select(
            F.lit(t).alias("table_name"),
            "current_rows",
            "carried_rows",
            (F.col("current_rows") + F.col("carried_rows")).alias("merged_rows"),
        )
        for t, df in merged.items()
    ]
    return _union_all(parts)


def weekly_flat_file_refresh(
    spark: SparkSession,
    root: str,
    out: str,
    current: _dt.date | None = None,
    previous: _dt.date | None = None,
    location: str = "Multnomah",
) -> DataFrame:
    """The weekly analysis: merge, flat file, CSV exports and the two reports.

    Rows within a case are ordered current snapshot first, then filing year and
    id. The flat file is written once (typed) and read back for the reports and
    the result, so it is computed only once.
    """
    merged, cur = merge_snapshots(spark, root, current, previous)
    demographics = tb.read_dimension(spark, root, "demographics")
    return write_analysis(spark, merged, demographics, f"{out.rstrip('/')}/{cur.isoformat()}", location)


def write_analysis(
    spark: SparkSession, merged: Mapping[str, DataFrame], demographics: DataFrame, run: str, location: str
) -> DataFrame:
    """Write merged tables, flat file and the two reports under the folder `run`; return the flat file."""
    merged = stage(spark, merged, f"{run}/merged")
    flat = ff.flat_file(merged)
    sinks.export_parquet(flat, f"{run}/typed/flat_file")
    flat = spark.read.parquet(f"{run}/typed/flat_file")
    weekly = rp.weekly_pivot(rp.weekly_judgments(merged["judgments"], merged["case_overviews"], location))
    outputs = {f"csv/{t}": df.drop("source_rank") for t, df in merged.items()}
    outputs["csv/flat_file"] = flat
    outputs["reports/county_summary"] = rp.county_summary(flat, demographics).coalesce(1)
    tasks = [_csv_task(df, f"{run}/{name}") for name, df in outputs.items()]
    tasks.append(lambda: sinks.export_csv(weekly.coalesce(1), f"{run}/reports/weekly_judgments", null=""))
    sinks.run_together(tasks)
    return flat


def legacy_flat_file_export(
    spark: SparkSession,
    root: str,
    out: str,
    snapshot: _dt.date | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """The legacy job: stack the yearly stores, build the legacy flat file, export seven tables.

    Tables are stacked in filing-year order without de-duplication and without
    carry-forward; exports are CSV and Parquet under the snapshot date.
    """
    snapshot = snapshot or tb.latest_snapshot(spark, root)
    stacked = {}
    for t in schemas.CASE_TABLES:
        df = tb.union_filing_years(spark, root, t, snapshot, years).withColumnRenamed("source_ord", "source_rank")
        stacked[t] = df
    flat = ff.flat_file_legacy(stacked)
    run = f"{out.rstrip('/')}/{snapshot.isoformat()}"
    sinks.export_parquet(flat, f"{run}/typed/flat_file")
    flat = spark.read.parquet(f"{run}/typed/flat_file")
    sinks.export_csv(flat, f"{run}/csv/flat_file")
    for t, df in stacked.items():
        rows = df.drop("source_rank")
        if t == "case_overviews":
            rows = rows.withColumn("style", F.regexp_replace("style", "\n", " "))
        sinks.export_csv(rows, f"{run}/csv/{t}")
        sinks.export_parquet(rows, f"{run}/typed/{t}")
    return flat


# Crawl ingestion


def _filing_year(code: F.Column) -> F.Column:
    return (F.lit(2000) + F.expr("try_cast(substring(case_code, 1, 2) AS INT)")).cast("int")


def _numbered(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Give rows an `id` in page order within each case (page, then position on the page).

    Pages are the buckets of `number_within`, so a case spread over many pages
    is numbered across many tasks.
    """
    numbered = number_within(rows, "case_code", F.col("page_ord"), ["ordinal"], name="id")
    return numbered.withColumn("filing_year", _filing_year(F.col("case_code"))).select("id", *cols, "filing_year")


def pages_to_tables(parsed: DataFrame, files: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six case tables from parsed pages (each page once); truncated and empty pages give no rows.

    Overviews keep the first listing of each case. Child rows are numbered per
    case in page order. With a download manifest, `files` has a row for each stored
    complaint link; without one, for each link, with a NULL storage path.
    """
    parsed = ex.whole_pages(parsed)
    overviews = ex.dedupe_case_overviews(ex.extract_case_overviews(parsed)).withColumn(
        "filing_year", _filing_year(F.col("case_code"))
    )
    parties = _numbered(ex.extract_case_parties(parsed), ["case_code", "name", "addr", "others", "party_side", "removed"])
    lawyers = _numbered(ex.extract_lawyers(parsed), ["case_code", "party_name", "name", "status", "striked"])
    judgments = _numbered(ex.extract_judgments(parsed), ["case_code", "case_type", "party", "decision", "date"])
    events = _numbered(ex.extract_case_events(parsed), schemas.record_columns("case_events")[1:])
    links = ex.complaint_file_links(parsed).select(
        "page_ord", "case_code", F.posexplode("file_urls").alias("ordinal", "url")
    )
    if files is not None:
        links = links.join(files.select("url", "path"), "url")
    else:
        links = links.withColumn("path", F.lit(None).cast("string"))
    file_rows = _numbered(links, ["case_code", "url", "path"])
    return {
        "case_overviews": overviews,
        "case_parties": parties,
        "lawyers": lawyers,
        "judgments": judgments,
        "case_events": events,
        "files": file_rows,
    }


def ingest_court_pages(
    spark: SparkSession,
    pages: DataFrame,
    out: str,
    snapshot: _dt.date | None = None,
    downloads: DataFrame | None = None,
    only_cases: bool = False,
) -> DataFrame:
    """Turn a crawl's pages into a new snapshot of the six tables; return its overviews.

    Pages are parsed once; the parsed rows are written and read back so all six
    tables come from one parse. Pages that fail to parse are written to a
    quarantine table with the error. `downloads` (url, path) names where documents
    were stored. With `only_cases`, readable detail pages without a case code give no rows.
    The snapshot folder is replaced on rerun.
    """
    if snapshot is None:
        snapshot = pages.agg(F.min(F.to_date("fetched_at"))).first()[0]
    run = f"{out.rstrip('/')}"
    parsed_path = f"{run}/parsed/snapshot_date={snapshot.isoformat()}"
    ex.distinct_pages(pg.parse_pages(pages)).write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    errors = parsed.where(F.col("reason").isNotNull() | F.col("error").isNotNull())
    errors = errors.select("page_ord", "kind", "case_code", "error", "reason")
    errors.write.mode("overwrite").parquet(f"{run}/quarantine/snapshot_date={snapshot.isoformat()}")
    # Detail pages without a case code belong to no case.
    of_cases = parsed.where((F.col("kind") != "detail") | F.col("case_code").isNotNull()) if only_cases else parsed
    tables = pages_to_tables(of_cases, downloads)
    store = f"{run}/store"
    sinks.write_snapshot(tables, store, snapshot)
    stored = sinks.read_store(spark, store, "case_overviews").where(F.col("snapshot_date") == F.lit(snapshot))
    return stored.select(*ex.OVERVIEW_COLUMNS)


def crawl_to_flat_file(
    spark: SparkSession, root: str, pages: DataFrame, out: str, location: str = rules.WEEKLY_REPORT_LOCATION
) -> DataFrame:
    """From a crawl's pages to the flat file and reports, in one run.

    The pages become a snapshot of their own; cases the crawl missed are carried over
    from the latest snapshot stored under `root`. Detail pages without a case code
    belong to no case and are left out. A rerun over the same pages replaces its output.
    """
    crawled = pages.agg(F.min(F.to_date("fetched_at"))).first()[0] or tb.latest_snapshot(spark, root)
    downloads = tb.read_table(spark, root, "files").select("url", "path").where("path IS NOT NULL").distinct()
    ingest_court_pages(spark, pages, out, crawled, downloads, only_cases=True)
    merged = {}
    for name, previous in tb.read_case_tables(spark, root, tables=schemas.MERGED_TABLES).items():
        current = sinks.read_store(spark, f"{out.rstrip('/')}/store", name).where(F.col("snapshot_date") == F.lit(crawled))
        merged[name] = sn.carry_forward_ranked(current.select(*previous.columns), previous)
    demographics = tb.read_dimension(spark, root, "demographics")
    return write_analysis(spark, merged, demographics, f"{out.rstrip('/')}/{crawled.isoformat()}", location)
