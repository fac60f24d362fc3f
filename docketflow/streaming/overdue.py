"""Listed cases whose detail page has not arrived in time, reported while the crawl runs.

A batch stores what it adds for each case: the first listing and the earliest detail page.
Both are minima, so pages that arrive late, twice or in any order lead to the same result.
Every few batches one stores the whole state so far, and later ones start from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketflow.operators import extract as ex
from docketflow.sources import pages as pg
from docketflow.streaming import crawl

LIMIT = "1 hour"


def _added(batch: DataFrame) -> DataFrame:
    """What a batch of pages says of each case, and the newest fetch time in a row without a case."""
    whole = batch.where(F.lower("html").contains("</html>"))
    times = whole.groupBy("page_ord").agg(F.min("fetched_at").alias("fetched_at"))
    rows = ex.extract_case_overviews(pg.parse_pages(whole.where("kind = 'listing'"))).join(times, "page_ord")
    rows = rows.where("case_code != ''").select(
        "case_code", F.struct("fetched_at", "page_ord", "row_pos", "url", "location").alias("listing"),
        F.lit(None).cast("timestamp").alias("page"), F.lit(None).cast("timestamp").alias("newest"),
    )
    pages = whole.where("kind = 'detail' AND case_code IS NOT NULL").selectExpr(
        "case_code", "NULL AS listing", "fetched_at AS page", "NULL AS newest"
    )
    newest = batch.selectExpr("NULL AS case_code", "NULL AS listing", "NULL AS page", "fetched_at AS newest")
    return _folded(rows.unionByName(pages).unionByName(newest))


def _folded(state: DataFrame) -> DataFrame:
    return state.groupBy("case_code").agg(F.min("listing").alias("listing"), F.min("page").alias("page"), F.max("newest").alias("newest"))


def _state(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The last whole state and all batches after it; with `before`, as they were ahead of that batch."""
    log = spark.read.parquet(f"{target.rstrip('/')}/state")
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    whole = log.where("folded = 1").agg(F.max("batch_id")).first()[0]
    return _folded(log.where(F.col("batch_id") >= (whole or 0)))


def _overdue(state: DataFrame, limit: str) -> DataFrame:
    newest = state.where("case_code IS NULL").select(F.col("newest").alias("now"))
    due = F.expr(f"listing.fetched_at + INTERVAL {limit}")
    late = state.where(F.col("listing").isNotNull() & (F.col("page").isNull() | (F.col("page") > due))).withColumn("due", due)
    # `newest` is a single row.
    return late.join(F.broadcast(newest), F.col("due") < F.col("now")).select(
        "case_code", "listing.location", "listing.url", F.col("listing.fetched_at").alias("listed_at")
    )


def start_overdue_pages(
    spark: SparkSession, source: str, target: str, checkpoint: str, limit: str = LIMIT,
    files_per_trigger: int | None = None, once: bool = True, fold_every: int = crawl.FOLD_EVERY,
) -> StreamingQuery:
    """Report cases that become overdue, each once, under `<target>/reports`.

    A batch that runs again after a failure replaces its state and its reports.
    """
    root = target.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        added = _added(batch)
        fold = batch_id > 0 and (batch_id + 1) % fold_every == 0
        if fold:
            added = _folded(added.unionByName(_state(session, root, batch_id)))
        added.write.mode("overwrite").parquet(f"{root}/state/batch_id={batch_id}/folded={int(fold)}")
        overdue = _overdue(_state(session, root, batch_id + 1), limit)
        if batch_id > 0:
            known = session.read.parquet(f"{root}/reports").where(F.col("batch_id") < batch_id)
            overdue = overdue.join(known, "case_code", "left_anti")
        overdue.write.mode("overwrite").parquet(f"{root}/reports/batch_id={batch_id}")

    pages = crawl.page_stream(spark, source, files_per_trigger, dedupe=False)
    return crawl.start_batches(pages, checkpoint, write, "overdue_pages", once)


def read_reports(spark: SparkSession, target: str) -> DataFrame:
    """Every report made, with the batch that made it. A page that arrived out of order may since have cleared a case."""
    return spark.read.parquet(f"{target.rstrip('/')}/reports")


def read_overdue_pages(spark: SparkSession, target: str, limit: str = LIMIT) -> DataFrame:
    """The cases overdue by all pages seen so far: case_code, location, url and listed_at."""
    return _overdue(_state(spark, target), limit)
