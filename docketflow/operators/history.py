"""One history instead of many weekly snapshots: each case's listing with the weeks in which it stood unchanged.

The stored history has two parts. Rows that a week closed never change again and lie in
that week's folder under `closed`. Rows still open are stored for each week under `open`;
the newest such folder counts, and older ones may be deleted.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEY = ["filing_year", "case_code"]
LISTING = ["style", "case_type", "date", "url", "status", "location"]
COLUMNS = [*KEY, "valid_from", "valid_to", *LISTING]


def case_history(snapshots: DataFrame, weeks: Sequence[_dt.date]) -> DataFrame:
    """Fold the overviews of all `weeks` (in date order): a row per case and longest run of unchanged weeks.

    `valid_to` is the week that follows a run's last, or NULL for the newest week. A week
    without the case ends a run. A case has one row for each week at most, so the window
    over a case is small.
    """
    days = F.array(*[F.lit(w) for w in weeks])
    rows = snapshots.select(*KEY, *LISTING, F.array_position(days, F.col("snapshot_date")).alias("week"))
    rows = rows.dropDuplicates([*KEY, "week"]).withColumn("listing", F.struct(*LISTING))
    by_week = Window.partitionBy(*KEY).orderBy("week")
    same = (F.lag("week").over(by_week) == F.col("week") - 1) & F.lag("listing").over(by_week).eqNullSafe(F.col("listing"))
    rows = rows.withColumn("starts", F.when(same, 0).otherwise(1))
    rows = rows.withColumn("run", F.sum("starts").over(by_week))
    runs = rows.groupBy(*KEY, "run").agg(F.min("week").alias("first"), F.max("week").alias("last"), F.min_by("listing", "week").alias("l"))
    day = lambda n: F.get(days, (n - 1).cast("int"))
    return runs.select(
        *KEY, day(F.col("first")).alias("valid_from"), day(F.col("last") + 1).alias("valid_to"), *[f"l.{c}" for c in LISTING]
    )


def write_history(history: DataFrame, folder: str, week: _dt.date) -> None:
    """Store a whole history whose newest week is `week`; readers pass over what earlier weeks wrote."""
    closed = history.where("valid_to IS NOT NULL")
    closed.write.mode("overwrite").parquet(_path(folder, "closed", week))
    still = history.where("valid_to IS NULL").withColumn("whole", F.lit(True))
    still.write.mode("overwrite").parquet(_path(folder, "open", week))


def _path(folder: str, part: str, week: _dt.date) -> str:
    return f"{folder.rstrip('/')}/{part}/week={week.isoformat()}"


def _part(spark: SparkSession, folder: str, part: str) -> DataFrame:
    return spark.read.option("basePath", f"{folder.rstrip('/')}/{part}").parquet(f"{folder.rstrip('/')}/{part}")


def read_history(spark: SparkSession, folder: str, newest: _dt.date | None = None) -> DataFrame:
    """The stored history as of the week `newest`, by default the last one added."""
    still = _part(spark, folder, "open")
    newest = newest or still.agg(F.max("week")).first()[0]
    start = still.where(F.col("whole") & (F.col("week") <= F.lit(newest))).agg(F.max("week")).first()[0]
    closed = _part(spark, folder, "closed").where(F.col("week").between(F.lit(start), F.lit(newest)))
    return closed.select(*COLUMNS).unionByName(still.where(F.col("week") == F.lit(newest)).select(*COLUMNS))


def add_week(spark: SparkSession, folder: str, overviews: DataFrame, week: _dt.date) -> None:
    """Add a newer week to a stored history; only its open rows are read.

    Adding the newest week again replaces what that week wrote, so a job that failed
    midway can simply run again.
    """
    still = _part(spark, folder, "open").where(F.col("week") < F.lit(week))
    last = still.agg(F.max("week")).first()[0]
    before = still.where(F.col("week") == F.lit(last)).select(*KEY, "valid_from", F.struct(*LISTING).alias("old"))
    now = overviews.select(*KEY, F.struct(*LISTING).alias("new")).dropDuplicates(KEY)
    both = before.join(now, KEY, "full")
    unchanged = F.col("old").eqNullSafe(F.col("new"))
    closed = both.where(F.col("old").isNotNull() & ~unchanged)
    closed = closed.select(*KEY, "valid_from", F.lit(week).alias("valid_to"), "old.*")
    closed.write.mode("overwrite").parquet(_path(folder, "closed", week))
    since = F.when(unchanged, F.col("valid_from")).otherwise(F.lit(week))
    current = both.where(F.col("new").isNotNull())
    current = current.select(*KEY, since.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "new.*")
    current.withColumn("whole", F.lit(False)).write.mode("overwrite").parquet(_path(folder, "open", week))


def as_of(history: DataFrame, week: _dt.date) -> DataFrame:
    """The overviews stored for one week, rebuilt from the history."""
    stood = (F.col("valid_from") <= F.lit(week)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(week)))
    return history.where(stood).select(*KEY, *LISTING)
