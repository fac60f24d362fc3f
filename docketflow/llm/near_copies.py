"""Near-duplicate documents by circulant MinHash and exact confirmation.

A document is the set of its five-word shingles. One permutation scatters the
shingles, a second one, shifted by one place for each coordinate, gives all
coordinates of the signature. Documents that agree on a whole band of coordinates
are candidates. Equal sets are merged first, so a group of copies counts once; the
candidates are then linked to the most central member of each bucket, and only
documents that are still apart are compared with each other. Every link is confirmed on the
full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.components import connected_components
from docketflow.llm.staging import stage
from docketflow.llm.texts import Texts, add_columns, mix, runs_of

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
BAND_SIZE = 5
# Share of the pairs right at the wanted similarity that agree on no band.
MISSED = 1e-5
PLACES = 1 << 20
# Members compared with each other at once are two chunks of about this many.
CHUNK = 256
COLUMNS = 8192


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and where each text's begin.

    A text of one to four words has its whole word sequence as its only shingle.
    """
    starts, ends = texts.words()
    first = texts.first_of(starts)
    n = np.diff(first)
    words = texts.hashes(texts.prefix_hashes(), starts, ends)
    owner = np.repeat(np.arange(texts.count), n)
    full = np.arange(len(words)) + SHINGLE_WORDS <= first[1:][owner]
    shingles, owners = runs_of(words, SHINGLE_WORDS)[full], owner[full]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(n == size)
        shingles = np.concatenate([shingles, runs_of(words, size)[first[short]] ^ np.uint64(size)])
        owners = np.concatenate([owners, short])
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[new], np.searchsorted(owners[new], np.arange(texts.count + 1))


def bands_for(percent: int) -> int:
    """Bands needed to miss at most MISSED of the pairs with this similarity: 20 at 85 %, 29 at 80 %."""
    agree = (percent / 100) ** BAND_SIZE
    return 1 if agree >= 1 else math.ceil(math.log(MISSED) / math.log1p(-agree))


@lru_cache(maxsize=1)
def _second_permutation(bands: int) -> np.ndarray:
    order = np.random.default_rng(85).permutation(PLACES).astype(np.int32)
    return np.concatenate([order, order[: bands * BAND_SIZE]])


def band_keys(shingles: np.ndarray, first: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band (columns) of each text (rows); texts without shingles get zeros."""
    order = _second_permutation(bands)
    full = np.flatnonzero(np.diff(first))
    keys = np.zeros((len(first) - 1, bands), np.uint64)
    if not len(full):
        return keys
    place = (mix(shingles ^ np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(44)).astype(np.int64)
    for band in range(bands):
        key = np.full(len(full), band, np.uint64)
        for k in range(band * BAND_SIZE, (band + 1) * BAND_SIZE):
            least = np.minimum.reduceat(order[k : k + PLACES].take(place), first[:-1][full])
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + least.astype(np.uint64))
        keys[full, band] = key
    return keys


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64), pa.int64()))


def _signatures(column: pa.Array, bands: int) -> list:
    """Set size, two keys that identify the set, and the band keys of each text."""
    shingles, first = shingle_sets(Texts.of(column, lower=True))
    n = np.diff(first)
    identity = []
    for salt in (1, 2):
        total = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(mix(shingles + np.uint64(salt)), out=total[1:])
        identity.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
    keys = band_keys(shingles, first, bands)
    return [n.astype(np.int64), *identity, _lists(keys.ravel(), np.arange(len(n) + 1) * bands)]


def _sets(column: pa.Array) -> list:
    return [_lists(*shingle_sets(Texts.of(column, lower=True)))]


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("rep").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("rep").alias("b"), F.col("shingles").alias("sb"))
    # Sets of very different sizes cannot be similar; these sizes travel with the pair.
    near = pairs.where((100 * F.least("na", "nb")) >= percent * F.greatest("na", "nb"))
    both = near.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * common >= percent * (F.col("na") + F.col("nb") - common)).select("a", "b")


def _links_between_parts(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) between members of one bucket that belong to different parts.

    A large bucket is cut into chunks by a hash, and every two chunks meet in a group of
    limited size. The groups are compared where their sets are, so only links leave them.
    """
    split = placed.groupBy("band", "bucket").agg((F.min("part") != F.max("part")).alias("split")).where("split")
    placed = placed.join(split.drop("split"), ["band", "bucket"])
    chunks = F.ceil(F.col("members") / CHUNK)
    placed = placed.withColumn("own", F.pmod(F.xxhash64("rep"), chunks))
    met = placed.withColumn("met", F.explode(F.sequence(F.lit(0), chunks - 1)))
    group = F.struct("band", "bucket", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"))
    rows = met.select(F.xxhash64(group).alias("group"), "rep", "part").join(sets, "rep").select("group", "rep", "part", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            groups = np.asarray(batch.column(0))
            edges = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if waiting and end > start and waiting[0].column(0)[0] != batch.column(0)[start]:
                    yield _linked(waiting, percent)
                    waiting = []
                if end > start:
                    waiting.append(batch.slice(start, end - start))
        if waiting:
            yield _linked(waiting, percent)

    ordered = rows.repartition("group").sortWithinPartitions("group", "rep")
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def _linked(group: list[pa.RecordBatch], percent: int) -> pa.RecordBatch:
    """One confirmed link for every two parts of a group that have any."""
    table = pa.Table.from_batches(group).combine_chunks()
    rep, part = np.asarray(table["rep"]), np.asarray(table["part"])
    lists = table["shingles"].combine_chunks()
    sizes = np.asarray(pc.list_value_length(lists)).astype(np.int64)
    _, code, times = np.unique(np.asarray(lists.flatten()), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(rep)), sizes)
    often = np.flatnonzero(times > 1)
    place = np.full(len(times), -1)
    place[often] = np.arange(len(often))
    code = place[code]
    common = np.zeros((len(rep), len(rep)), np.float32)
    for low in range(0, len(often), COLUMNS):
        here = (code >= low) & (code < low + COLUMNS)
        has = np.zeros((len(rep), COLUMNS), np.float32)
        has[row[here], code[here] - low] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    x, y = np.nonzero(linked & (part[:, None] < part))
    _, first = np.unique(np.stack([part[x], part[y]], axis=1), axis=0, return_index=True)
    return pa.RecordBatch.from_arrays([pa.array(rep[x[first]]), pa.array(rep[y[first]])], names=["a", "b"])


def near_copies(docs: DataFrame, percent: int = SIMILAR_PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked when their shingle sets share at least `percent` % of
    their union; `component_id` is the least doc_id that links lead to, and `kept`
    marks that document. Null texts and texts without words have no shingles and stay
    alone. Case of A-Z does not count. The key must be an integer; rows that repeat
    a key with equal text share one result, and a null key is never linked.
    """
    fields = [("n_shingles", T.LongType()), ("s1", T.LongType()), ("s2", T.LongType()), ("bands", T.ArrayType(T.LongType()))]
    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    make = partial(_signatures, bands=bands_for(percent))
    signed = stage(add_columns(source, "text", fields, make, ["doc_id"]), "copies-signed")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Documents with equal sets are one member from here on: the one of least doc_id.
    same = usable.groupBy("n_shingles", "s1", "s2").agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"))
    same = stage(same, "copies-distinct")
    banded = same.select("rep", F.col("n_shingles").alias("n"), F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stage(banded.join(shared, ["band", "bucket"]), "copies-buckets")
    # The member that meets most others over all its buckets is the likely origin of a group: its hub.
    met = members.groupBy("rep").agg(F.sum("members").alias("met"))
    hubs = members.join(met, "rep").groupBy("band", "bucket").agg(F.max(F.struct("met", "rep", "n")).alias("hub"))
    members = members.join(hubs, ["band", "bucket"])

    texts = members.select(F.col("rep").alias("doc_id")).distinct()
    wanted = source.join(texts, "doc_id").dropDuplicates(["doc_id"])
    sets = add_columns(wanted, "text", [("shingles", T.ArrayType(T.LongType()))], _sets, ["doc_id"])
    sets = stage(sets.withColumnRenamed("doc_id", "rep"), "copies-sets")

    pair = [F.least("rep", "hub.rep").alias("a"), F.greatest("rep", "hub.rep").alias("b")]
    size = lambda of: F.when(F.col("rep") == F.col(of), F.col("n")).otherwise(F.col("hub.n"))
    first = members.where("rep != hub.rep").select("*", *pair).select("a", "b", size("a").alias("na"), size("b").alias("nb"))
    links = stage(_confirmed(first.distinct(), sets, percent), "copies-links")
    parts = connected_components(links)

    # Other members of a bucket that are still apart: compare them with each other.
    placed = members.where("rep != hub.rep").join(parts.withColumnRenamed("node", "rep"), "rep", "left")
    placed = placed.select("band", "bucket", "rep", "members", F.coalesce("component", "rep").alias("part"))
    more = stage(_links_between_parts(placed, sets, percent), "copies-links")
    if not more.isEmpty():
        joined = parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
        parts = connected_components(joined)

    found = same.join(parts.withColumnRenamed("node", "rep"), "rep", "left")
    found = found.select("n_shingles", "s1", "s2", F.coalesce("component", "rep").alias("component_id"))
    out = signed.drop("bands").join(found, ["n_shingles", "s1", "s2"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
