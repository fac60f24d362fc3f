"""Structured Streaming over the crawl's page stream.

Pages arrive as files in fetch order; a page can be redelivered (same
`page_ord`) and can arrive late relative to its neighbours. All streams
share one shape:

* the source is a Parquet folder read with the declared page schema;
* redeliveries are dropped in the state store with
  `dropDuplicatesWithinWatermark("page_ord")`, whose state is bounded by the
  event-time lateness allowed on `fetched_at`;
* each micro-batch's result is written by `foreachBatch` into its own
  `batch_id=<n>` folder with overwrite, so a batch replayed after a failure
  replaces its earlier attempt instead of adding to it;
* progress lives in the checkpoint folder, so a stopped query restarts after
  the last committed batch.

The stored batches form an append-only log keyed by the output key; readers
resolve it (minimum for overviews, sums for counts), which is the upsert that
a table format with MERGE would do in place. The overview log is folded every
few batches: such a batch stores the whole table so far, and readers start there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketflow import schemas
from docketflow.functions.dates import parse_date
from docketflow.operators import extract as ex
from docketflow.sources import pages as pg

# Pages of the crawl arrive up to three hours late; redeliveries are remembered for longer.
LATENESS = "6 hours"
# Bytes of new files that a batch takes. Every batch has a fixed cost (its jobs, and a task for each part of
# the state), so a crawl of many files is read in few large batches.
BATCH_BYTES = 1 << 30
# The overview table is stored whole again after so many batches.
FOLD_EVERY = 20


def page_stream(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None, lateness: str = LATENESS, dedupe: bool = True
) -> DataFrame:
    """Pages of a folder as a stream, redeliveries dropped within the allowed lateness.

    A batch takes `BATCH_BYTES` of new files, or `files_per_trigger` files if given.
    """
    size = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    stream = spark.readStream.schema(schemas.table_schema("court_pages")).option(*size).parquet(folder)
    return without_redeliveries(stream, lateness) if dedupe else stream


def without_redeliveries(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each page once; give it only the columns still needed, as whole rows are shuffled."""
    return stream.withWatermark("fetched_at", lateness).dropDuplicatesWithinWatermark(["page_ord"])


def _batch_writer(target: str, fn):
    def write(batch: DataFrame, batch_id: int) -> None:
        fn(batch).write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")

    return write


def start_batches(stream: DataFrame, checkpoint: str, write, name: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.queryName(name)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Overview ingestion


def _listing_rows(batch: DataFrame) -> DataFrame:
    """Listing rows of a batch of pages, reduced to the first listing per case in the batch."""
    parsed = ex.whole_pages(pg.parse_pages(batch))
    rows = ex.extract_case_overviews(parsed).where(F.col("case_code").isNotNull() & (F.col("case_code") != ""))
    rest = [c for c in ex.OVERVIEW_COLUMNS if c != "case_code"]
    return rows.groupBy("case_code").agg(F.min(F.struct("page_ord", "row_pos", *rest)).alias("w"))


def start_overview_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    once: bool = True,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Stream listing pages into the overview table: per case, the first listing so far.

    A batch stores its own candidates; every `fold_every`th also takes in all earlier
    ones. The minimum per case absorbs redelivered pages, so no page is dropped for
    being late.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _listing_rows(batch)
        fold = (batch_id + 1) % fold_every == 0
        if fold and batch_id > 0:
            rows = _first_listings(rows.unionByName(_current_log(batch.sparkSession, target, batch_id)))
        rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}/folded={int(fold)}")

    pages = page_stream(spark, source, files_per_trigger, dedupe=False).where(F.col("kind") == "listing")
    return start_batches(pages, checkpoint, write, "overview_ingest", once)


def _first_listings(log: DataFrame) -> DataFrame:
    return log.groupBy("case_code").agg(F.min("w").alias("w"))


def _current_log(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The last folded batch and all later ones; with `before`, as they were ahead of that batch."""
    log = spark.read.parquet(target)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    folded = log.where("folded = 1").agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") >= (folded or 0)).select("case_code", "w")


def read_overviews(spark: SparkSession, target: str) -> DataFrame:
    """The overview table so far: per case, the listing with the smallest (page_ord, row position)."""
    rest = [c for c in ex.OVERVIEW_COLUMNS if c != "case_code"]
    return _first_listings(_current_log(spark, target)).select("case_code", *[F.col(f"w.{c}").alias(c) for c in rest])


def compact_overviews(spark: SparkSession, target: str, snapshot_table: str) -> DataFrame:
    """Write the resolved overview table once the stream has caught up."""
    read_overviews(spark, target).write.mode("overwrite").parquet(snapshot_table)
    return spark.read.parquet(snapshot_table)


# Alerts on new and changed cases


def start_case_alerts(
    spark: SparkSession, stored: DataFrame, source: str, target: str, checkpoint: str, files_per_trigger: int | None = None, once: bool = True
) -> StreamingQuery:
    """Compare each batch's listed cases with the stored overviews: `change` is new, status, or NULL if none.

    A case stored under several filing years is compared with the latest. Unchanged
    cases are logged too, since an earlier listing of a case can arrive after a later one.
    """
    known = stored.groupBy("case_code").agg(F.max(F.struct("filing_year", "status")).alias("old"))

    def compared(batch: DataFrame) -> DataFrame:
        change = F.when(F.col("old").isNull(), "new").when(~F.col("old.status").eqNullSafe(F.col("w.status")), "status")
        rows = _listing_rows(batch).join(known, "case_code", "left")
        return rows.select("case_code", "w", change.alias("change"), F.col("old.status").alias("old_status"))

    pages = page_stream(spark, source, files_per_trigger, dedupe=False).where(F.col("kind") == "listing")
    return start_batches(pages, checkpoint, _batch_writer(target, compared), "case_alerts", once)


def read_case_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts so far, one per new or changed case, by the case's first listing."""
    first = spark.read.parquet(target).groupBy("case_code").agg(F.min(F.struct("w", "change", "old_status")).alias("a"))
    return first.where("a.change IS NOT NULL").select(
        "case_code",
        F.col("a.change").alias("change"),
        F.col("a.w.location").alias("location"),
        parse_date("a.w.date").alias("filed"),
        F.col("a.old_status").alias("old_status"),
        F.col("a.w.status").alias("new_status"),
    )


# Filings per court and 15-day window


def window_start(d) -> F.Column:
    """Start of the 15-day search window holding a date: 1 January plus 15 * floor((doy - 1) / 15)."""
    return F.date_add(F.trunc(d, "year"), (F.floor((F.dayofyear(d) - 1) / 15) * 15).cast("int"))


def _window_cases(stream: DataFrame) -> DataFrame:
    parsed = pg.parse_pages(stream.where(F.col("kind") == "listing"))
    rows = ex.extract_case_overviews(parsed)
    d = parse_date("date")
    return (
        rows.where(d.isNotNull() & F.col("case_code").isNotNull())
        .select("location", window_start(d).alias("window_start"), "case_code")
        .dropDuplicates(["location", "window_start", "case_code"])
    )


def _window_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy("location", "window_start").agg(F.count(F.lit(1)).alias("cases"))


def start_filings_by_window(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int | None = None, once: bool = True
) -> StreamingQuery:
    """Distinct listed cases per court and window, counted as pages arrive.

    Each (court, window, case) is kept once in the state store, so a case
    listed again in a later batch adds nothing; batches write their new counts.
    """
    stream = _window_cases(page_stream(spark, source, files_per_trigger, dedupe=False))
    return start_batches(stream, checkpoint, _batch_writer(target, _window_counts), "filings_by_window", once)


def read_filings_by_window(spark: SparkSession, target: str) -> DataFrame:
    log = spark.read.parquet(target)
    return log.groupBy("location", "window_start").agg(F.sum("cases").cast("bigint").alias("cases"))


# Crawl progress


def _hourly(batch: DataFrame) -> DataFrame:
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    return batch.groupBy(hour.alias("hour"), "kind").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("bytes").cast("bigint").alias("bytes")
    )


def start_crawl_progress(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int | None = None, once: bool = True
) -> StreamingQuery:
    """Pages and bytes per kind and fetch hour (UTC), redeliveries counted once."""
    stream = page_stream(spark, source, files_per_trigger, dedupe=False)
    stream = without_redeliveries(
        stream.select("page_ord", "fetched_at", "kind", F.octet_length("html").alias("bytes"))
    )
    return start_batches(stream, checkpoint, _batch_writer(target, _hourly), "crawl_progress", once)


def read_crawl_progress(spark: SparkSession, target: str) -> DataFrame:
    log = spark.read.parquet(target)
    return log.groupBy("hour", "kind").agg(
        F.sum("pages").cast("bigint").alias("pages"), F.sum("bytes").cast("bigint").alias("bytes")
    )
