"""Connected components of a links table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.staging import stage


def _to_least(edges: DataFrame) -> DataFrame:
    """For every `node`, the least of itself and its neighbours in `other`."""
    return edges.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its least reachable node) for every node of `links` (columns a, b).

    Each round first links every node's larger neighbours, then its smaller ones, to
    the least node around it. The rounds end when they change nothing.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node != other")
    edges = stage(edges.distinct(), "component-links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = both.join(_to_least(both), "node").where("other > node")
        large = large.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        joined = large.join(_to_least(large), "node")
        small = joined.select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = small.unionByName(joined.select("node", F.col("least").alias("other")))
        edges = stage(small.where("node != other").distinct(), "component-links")
        found = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, other))")).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
