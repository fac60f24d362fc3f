"""Reading the stored case tables.

A store is a folder holding one Parquet dataset per table (`<root>/<table>.parquet`
or `<root>/<table>`), either flat with `snapshot_date` and `filing_year` columns
or partitioned by them. Reads use the declared schema and filter on the snapshot
columns so Parquet statistics, or the partition layout, prune what is scanned.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schemas


def table_path(root: str, table: str) -> str:
    """Location of a table in a store; a folder `<table>`, as stores are written, comes after `<table>.parquet`.

    The active session's file systems are asked, so any path that Spark reads will do.
    """
    root = root.rstrip("/")
    candidate = f"{root}/{table}.parquet"
    spark = SparkSession.active()
    path = spark._jvm.org.apache.hadoop.fs.Path(candidate)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return candidate
    return f"{root}/{table}"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every row of a stored table (all snapshots), typed by the declared schema."""
    return spark.read.schema(schemas.table_schema(table)).parquet(table_path(root, table))


def snapshot_dates(spark: SparkSession, root: str, table: str = "case_overviews") -> list[_dt.date]:
    """Distinct snapshot dates of a table, oldest first (a handful of values)."""
    rows = read_raw(spark, root, table).select("snapshot_date").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def resolve_snapshots(
    spark: SparkSession,
    root: str,
    current: _dt.date | None = None,
    previous: _dt.date | None = None,
    table: str = "case_overviews",
) -> tuple[_dt.date, _dt.date | None]:
    """Current snapshot (default latest) and previous one (default the one before)."""
    if current is not None and previous is not None:
        return current, previous
    dates = snapshot_dates(spark, root, table)
    if not dates:
        raise ValueError(f"no snapshots stored for {table} under {root}")
    if current is None:
        current = dates[-1]
    if previous is None:
        earlier = [d for d in dates if d < current]
        previous = earlier[-1] if earlier else None
    return current, previous


def latest_snapshot(spark: SparkSession, root: str, table: str = "case_overviews") -> _dt.date:
    return resolve_snapshots(spark, root, table=table)[0]


def read_table(
    spark: SparkSession,
    root: str,
    table: str,
    snapshot: _dt.date | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Rows of one case table for one snapshot and optional filing years.

    The filter is on stored columns, so it reaches the Parquet scan as a pushed
    filter, or prunes partitions when the store is partitioned.
    """
    if snapshot is None:
        snapshot = latest_snapshot(spark, root)
    df = read_raw(spark, root, table).where(F.col("snapshot_date") == F.lit(snapshot))
    if years is not None:
        df = df.where(F.col("filing_year").isin([int(y) for y in years]))
    return df


def read_case_tables(
    spark: SparkSession,
    root: str,
    snapshot: _dt.date | None = None,
    tables: Sequence[str] = schemas.CASE_TABLES,
    years: Sequence[int] | None = None,
) -> dict[str, DataFrame]:
    """The case tables of one snapshot (default the latest), keyed by name."""
    if snapshot is None:
        snapshot = latest_snapshot(spark, root)
    return {t: read_table(spark, root, t, snapshot, years) for t in tables}


def union_filing_years(
    spark: SparkSession,
    root: str,
    table: str,
    snapshot: _dt.date | None = None,
    years: Sequence[int] | None = (2020, 2021, 2022),
) -> DataFrame:
    """Stack the yearly stores of one table, tagged with `source_ord`.

    `source_ord` is the 1-based position of the row's filing year in `years`, so
    later steps can keep the stacking order. Without `years`, every filing year of
    the table is stacked and the year itself is the order. Rows are not de-duplicated.
    """
    if years is None:
        every = read_table(spark, root, table, snapshot).withColumn("source_ord", F.col("filing_year"))
        return every.select("source_ord", *schemas.record_columns(table), "filing_year")
    years = [int(y) for y in years]
    df = read_table(spark, root, table, snapshot, years)
    ord_expr = F.lit(None).cast("int")
    for i, y in reversed(list(enumerate(years, start=1))):
        ord_expr = F.when(F.col("filing_year") == y, F.lit(i)).otherwise(ord_expr)
    cols = ["source_ord"] + schemas.record_columns(table) + ["filing_year"]
    return df.withColumn("source_ord", ord_expr).select(*cols)


def read_dimension(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A fixed table (demographics, file signatures) or the blob and page tables."""
    return read_raw(spark, root, table)
