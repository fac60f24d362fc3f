"""Numbering rows within a key without gathering the whole key into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(
    df: DataFrame, key: str, bucket: Column, order: Sequence[str], name: str = "ordinal"
) -> DataFrame:
    """Add `name`: the 1-based position of each row within `key`, by (`bucket`, `order`).

    `bucket` must increase with the order and bound how many rows share it (an
    id range, a page). Rows per bucket are counted (a partial aggregate), each
    bucket's offset is a running sum over the bucket table of its key, which
    is small, and row_number runs only inside a bucket. A key holding a large
    share of all rows is thus split over many tasks.
    """
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    return (
        keyed.join(offsets, [key, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(inside)).cast("bigint"))
        .drop("_bucket", "_offset")
    )
