"""Mix the sources of a corpus to target weights and spread the mix over output shards.

Every source gets a share of the corpus' words by weight, up to three times its own
size. Its documents fall into blocks by a hash of their key. Whole passes over the
source and a random choice of its blocks make up most of the target; the block that
would overshoot it is cut into smaller blocks, and at last single documents are
chosen from what is left. A splitting tree then deals the drawn blocks to shards:
each half of the shards gets a multivariate-hypergeometric draw of the blocks of all
sources, down to single shards, so that every shard has the mix's composition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.staging import stage
from docketflow.llm.texts import Texts, add_columns

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# The corpus is cut into about this many blocks, at least one for each source.
BLOCKS = 4096
# A block with more documents is cut into this many before single documents are chosen.
CUTS = 1024
GROUP_DOCUMENTS = 10_000
LEVELS = 5
SHARDS = 64
# A partition of the mixed corpus has about this many words at most.
PARTITION_WORDS = 100_000_000
SEED = 20


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS) -> dict[str | None, float]:
    """Words each source should give: all words shared by weight, no source above three times its size.

    Sources take the weights in turn by code point, a null source last. What a
    source cannot give is shared again among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), set(names)
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in names if s in free and left * weight[s] / total > MOST_COPIES * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in names if s in free}
        for s in full:
            targets[s] = float(MOST_COPIES * sizes[s])
            left -= targets[s]
            free.discard(s)
    return targets


def split_blocks(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), by halving the shards again and again."""
    if shards == 1:
        return blocks[None, :]
    half = shards // 2
    drawn = int(blocks.sum()) * half // shards
    left = rng.multivariate_hypergeometric(blocks, drawn, method="marginals") if blocks.sum() else blocks * 0
    return np.concatenate([split_blocks(left, half, rng), split_blocks(blocks - left, shards - half, rng)])


def _fraction(hashed: Column) -> Column:
    """A 64-bit hash as a number from 0 to below 1."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def _word_counts(docs: DataFrame, key: str, source: str, text: str) -> DataFrame:
    def make(column) -> list:
        texts = Texts.of(column)
        return [np.diff(texts.first_of(texts.words()[0])).astype(np.int64)]

    rows = docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text"))
    return add_columns(rows, "text", [("size", T.LongType())], make, ["doc_id", "source"])


def _nearest_subset(wanted: dict[str | None, int]):
    """A function for one source's last documents: mark those whose sizes add up to the words still wanted."""

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "place", "doc_id"], ascending=[False, True, True], ignore_index=True)
        source = rows["source"].iloc[0]
        left = wanted[None if pd.isna(source) else source]
        extra = []
        for size in rows["size"]:
            extra.append(0 < size <= left)
            left -= size if extra[-1] else 0
        # One more small document may come nearer than none.
        rest = [i for i, (x, n) in enumerate(zip(extra, rows["size"], strict=True)) if not x and n and n < 2 * left]
        if rest:
            extra[rest[-1]] = True
        rows["copies"] = rows["copies"] + np.array(extra, dtype="int32")
        return rows

    return choose


def _draw_blocks(
    blocks: dict[str | None, list], passes: dict[str | None, int], wanted: dict[str | None, int], rng: np.random.Generator
) -> tuple[list[tuple], int]:
    """Choose blocks (cell, words, documents) of each source at random while they fit into the words still wanted.

    Returns (source, cell, copies, open) for every block and the documents of the
    largest open one: the block, at most one per source, from which single documents
    are still needed. `wanted` is reduced by the words drawn.
    """
    plan, most = [], 0
    for source, found in blocks.items():
        found.sort()
        taken, is_open = set(), None
        for i in rng.permutation(len(found)):
            cell, words, documents = found[i]
            if words <= wanted[source]:
                taken.add(cell)
                wanted[source] -= words
            elif is_open is None:
                is_open = (cell, documents)
        if is_open and wanted[source]:
            most = max(most, is_open[1])
        else:
            is_open = (None, 0)
        plan += [(source, cell, passes[source] + (cell in taken), cell == is_open[0]) for cell, _, _ in found]
    return plan, most


def _deal(plan: list[tuple], shards: int, rng: np.random.Generator) -> list[tuple]:
    """Add to each planned block the shard of each of its copies, by the splitting tree."""
    drawn: dict[str | None, list[int]] = {}
    for i, (source, _, copies, is_open) in enumerate(plan):
        drawn.setdefault(source, []).extend([i] * (copies + is_open))
    quotas = np.array([len(x) for x in drawn.values()], np.int64)
    counts = split_blocks(quotas, shards, rng) if len(quotas) else np.zeros((shards, 0), np.int64)
    places: list[list[int]] = [[] for _ in plan]
    for k, blocks in enumerate(drawn.values()):
        for i, shard in zip(rng.permutation(blocks), np.repeat(np.arange(shards), counts[:, k]), strict=True):
            places[i].append(int(shard))
    return [(*p, s) for p, s in zip(plan, places, strict=True)]


def mix_plan(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[int, ...] = WEIGHTS,
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies and shards.

    `copies` (0 to 3) is how often the mix takes the whole document, `shards` lists
    the shard of each copy. The same input gives the same plan again. Null texts have
    size 0; documents without words go along with their block. The driver holds
    counts per source and block (BLOCKS plus the number of sources), never documents.
    """
    spark = docs.sparkSession
    place = _fraction(F.xxhash64(F.col("doc_id"), F.lit(seed)))
    rows = stage(_word_counts(docs, key, source, text).withColumn("place", place), "mix-sizes")
    sizes = {r[0]: r[1] for r in rows.groupBy("source").agg(F.sum("size")).collect()}
    targets = source_targets(sizes, weights)
    rng = np.random.default_rng(seed)
    block_words = max(1, sum(sizes.values()) // BLOCKS)
    passes = {s: min(MOST_COPIES, int((t + 0.5) // sizes[s])) if sizes[s] else 0 for s, t in targets.items()}
    wanted = {s: max(0, round(t) - passes[s] * sizes[s]) for s, t in targets.items()}
    cells = {s: float(max(1, -(-n // block_words))) for s, n in sizes.items()}

    columns = ["doc_id", "source", "size", "place", "copies", "shards"]
    rows, done = rows.withColumn("shards", F.lit(None).cast("array<int>")), []
    for level in range(LEVELS):
        rows = _join_source(rows, [(s, n) for s, n in cells.items()], "cells double")
        rows = rows.withColumn("cell", F.floor(F.col("place") * F.col("cells"))).drop("cells")
        blocks: dict[str | None, list] = {s: [] for s in targets}
        for r in rows.groupBy("source", "cell").agg(F.sum("size"), F.count(F.lit(1))).collect():
            blocks[r[0]].append((r[1], r[2], r[3]))
        plan, most = _draw_blocks(blocks, passes, wanted, rng)
        if level == 0:
            plan = _deal(plan, shards, rng)
            rows = _join_source(rows.drop("shards"), plan, "cell long, copies int, open boolean, shards array<int>")
        else:
            rows = _join_source(rows, plan, "cell long, copies int, open boolean")
        done.append(rows.where(~F.col("open")).select(*columns))
        rows = rows.where("open").select(*columns)
        if most <= GROUP_DOCUMENTS:
            break
        cells = {s: n * CUTS for s, n in cells.items()}
        rows = rows.drop("copies")
    if "copies" in rows.columns:
        done.append(rows.groupBy("source").applyInPandas(_nearest_subset(wanted), rows.schema))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    facts = [(s, sizes[s], targets[s]) for s in targets]
    return _join_source(out, facts, "source_size long, target double").select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        F.expr("slice(shards, 1, copies)").alias("shards"),
    )


def _join_source(rows: DataFrame, facts: list[tuple], fields: str) -> DataFrame:
    """Add facts by source, and by cell if they have one; a null source matches itself.

    There are at most BLOCKS plus the number of sources of them, so they are broadcast.
    """
    table = rows.sparkSession.createDataFrame(facts, f"source string, {fields}").alias("f")
    keys = [c for c in table.columns if c in ("source", "cell")]
    joined = rows.alias("r").join(F.broadcast(table), F.expr(" AND ".join(f"r.{k} <=> f.{k}" for k in keys)))
    return joined.select("r.*", *[f"f.{c}" for c in table.columns if c not in keys])


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mixed corpus: the rows of `docs`, repeated or left out by `mix_plan`, in training order.

    Rows of one shard stand together, shuffled within it. A shard covers as many
    partitions as its words need, so no task grows with the corpus. Columns are
    those of `docs`.
    """
    shards, seed = options.get("shards", SHARDS), options.get("seed", SEED)
    plan = stage(mix_plan(docs, key, source, text, **options).where("copies > 0"), "mix-plan")
    words = plan.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-words // PARTITION_WORDS))
    # Rows that repeat a key share one decision.
    plan = plan.groupBy(F.col("doc_id").alias("_key"), F.col("source").alias("_source")).agg(F.max("shards").alias("_shards"))
    same = docs[key].eqNullSafe(plan["_key"]) & docs[source].eqNullSafe(plan["_source"])
    rows = docs.join(plan, same).select(*docs.columns, F.posexplode("_shards").alias("_copy", "_shard"))
    # The whole part of a row's place is its shard, the rest its random position there.
    rows = rows.withColumn("_place", F.col("_shard") + _fraction(F.xxhash64(F.col(key), F.col("_copy"), F.lit(seed))))
    piece = F.floor(F.col("_place") * partitions / shards).cast("int")
    return rows.repartitionById(partitions, piece).sortWithinPartitions("_place", key, "_copy").select(*docs.columns)
