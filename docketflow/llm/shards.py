"""Divide a corpus into shards of limited size by extendible hashing.

A document belongs to the bucket that its key's hash begins with. Buckets start as
one and split on the next hash bit only where they hold more bytes than the limit,
so a shard is named by the shortest hash prefix whose documents fit. The directory
is worked out from byte counts by longer prefixes, never from single documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.staging import stage

SHARD_BYTES = 16 * 1024 * 1024
# Hash bits by which one pass over the documents counts bytes.
STEP = 12


def _prefix(column: str, bits) -> F.Column:
    """The first `bits` bits of a 60-bit hash."""
    return F.expr(f"shiftrightunsigned({column}, cast(60 - {bits} as int))")


def _hash(key: str, text: str) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text)), 4)


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, shard (hash prefix as bits) and shard_bytes.

    Every shard's texts have at most `limit` UTF-8 bytes together, except a single
    document that is longer itself (or copies of one key and text, which hash alike).
    Null and empty texts have no bytes. An empty table has no shards.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), _hash(key, text).alias("hash"))
    rows = stage(rows, "shard-sizes")
    done = None
    for low in range(0, 60, STEP):
        high = low + STEP
        cells = rows.groupBy(_prefix("hash", high).alias("cell")).agg(
            F.sum("n_bytes").alias("b"), (F.min("hash") == F.max("hash")).alias("alone")
        )
        depths = F.explode(F.sequence(F.lit(low + 1 if low else 0), F.lit(high)))
        cells = cells.select("cell", "b", "alone", depths.alias("depth"))
        cells = cells.withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {high} - depth)"))
        sums = cells.groupBy("depth", "prefix").agg(
            F.sum("b").alias("shard_bytes"), (F.min("alone") & (F.count(F.lit(1)) == 1)).alias("alone")
        )
        sums = sums.where((F.col("shard_bytes") <= limit) | F.col("alone"))
        found = (
            cells.select("cell", "depth", "prefix")
            .join(sums, ["depth", "prefix"])
            .groupBy("cell")
            .agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("s"))
        )
        rows = rows.withColumn("cell", _prefix("hash", high)).join(found, "cell", "left")
        name = F.expr("if(s.depth = 0, '', lpad(bin(s.prefix), s.depth, '0'))").alias("shard")
        part = rows.where("s IS NOT NULL").select("doc_id", "n_bytes", name, F.col("s.shard_bytes").alias("shard_bytes"))
        done = part if done is None else done.unionByName(part)
        rows = rows.where("s IS NULL").select("doc_id", "n_bytes", "hash")
        if high >= 60 or rows.isEmpty():
            break
    return done


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> None:
    """Write the documents below `folder`, one subfolder `shard=<bits>` per shard; the folder must be new."""
    shards = assign_shards(docs, limit, key, text).select(F.col("doc_id").alias("_key"), "shard").distinct()
    # Different texts of one key hash apart and may lie in different shards: a row goes where its own hash leads.
    bits = F.lpad(F.bin(_hash(key, text)), 60, "0")
    rows = docs.join(shards, docs[key].eqNullSafe(shards["_key"]) & bits.startswith(shards["shard"])).drop("_key")
    rows.repartition("shard").write.partitionBy("shard").parquet(folder)
