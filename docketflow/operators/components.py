"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.session import checkpoint_dir


def connected_components(pairs: DataFrame) -> DataFrame:
    """Each node of the columns `a` and `b`, with the smallest node that any chain of pairs connects it to.

    Every round links larger neighbours of a node to its smallest one, then the smaller
    ones, until each component is a star around its smallest node. Rounds grow with the
    logarithm of a component's width. No step gathers a component in one place, and each
    round is stored, so lost executors cost a round at most.
    """
    checkpoint_dir(pairs.sparkSession)
    edges = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        ways = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = ways.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = ways.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
