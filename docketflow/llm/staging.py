"""Reading corpus tables and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from docketflow.session import checkpoint_dir


def read_corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """One table of a corpus folder, by any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stage(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and return the stored rows.

    Later steps read the files instead of computing `df` again, also after an
    executor was lost. Every call writes to a folder of its own, which stays: results
    are read from it lazily. Clear the checkpoint folder once an application has ended.
    `options` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
