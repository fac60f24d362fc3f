"""How the sources of each language differ in their words.

A first pass counts, exactly, in how many documents of a language each word occurs; rare
words go. The kept words get a minimal perfect hash, in shards of limited size, which gives
each a slot of its own and holds the word there to tell it from words that were dropped.
With these hashes at hand, a second pass adds every word of a text to its slot in a dense
array of its source, so only totals are shuffled. Sources are then compared over blocks of slots.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docketflow.llm.staging import stage
from docketflow.llm.texts import Texts, slices
from docketflow.session import ship_package

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SLICE_BYTES = 5_000_000
# Words in one perfect hash, words whose hashes the workers hold in one pass over the texts, and slots of
# all sources that a task fills before it passes them on.
SHARD_TERMS = 250_000
PASS_TERMS = 2_000_000
HELD_SLOTS = 10_000_000
# Sources times slots that one task compares at once.
BLOCK_CELLS = 500_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = _LETTER[0x80:] = True


class PerfectHash:
    """Gives each of n distinct words its own slot from 0 to n - 1.

    Each level is a row of bits, twice as many as words are left. A word alone at its
    place sets the bit there; the others go on to the next level, hashed anew. A word's
    slot is the number of bits set before its own.
    """

    def __init__(self, words: list[str]):
        place, left, sizes, start = np.zeros(len(words), np.int64), np.arange(len(words)), [], 0
        while len(left):
            size = 2 * len(left)
            at = self._places([words[i] for i in left], len(sizes), size)
            alone = np.bincount(at, minlength=size)[at] == 1
            place[left[alone]] = start + at[alone]
            left = left[~alone]
            sizes.append(size)
            start += size
        bits = np.zeros(-(-start // 64) * 64, bool)
        bits[place] = True
        self.sizes = sizes
        self.bits = np.packbits(bits, bitorder="little").view("<u8") if start else np.zeros(0, "<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits))]).astype(np.int64)
        self.words = pa.array(words, pa.string()).take(pa.array(np.argsort(place)))

    @staticmethod
    def _places(words: list[str], level: int, size: int) -> np.ndarray:
        hashed = np.fromiter((xxhash.xxh3_64_intdigest(w, level) for w in words), np.uint64, len(words))
        return (hashed % np.uint64(size)).astype(np.int64)

    def slots(self, words: pa.Array) -> np.ndarray:
        """The slot of each word, -1 for words that have none."""
        texts, out, left, start = words.to_pylist(), np.zeros(len(words), np.int64), np.arange(len(words)), 0
        for level, size in enumerate(self.sizes):
            at = start + self._places([texts[i] for i in left], level, size)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = (self.before[at >> 6] + below)[found]
            left = left[~found]
            start += size
        if not self.sizes:
            return out - 1
        same = pc.equal(self.words.take(pa.array(out)), words).to_numpy(zero_copy_only=False)
        same[left] = False
        return np.where(same, out, -1)


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All terms of a slice of texts: the row of each, its place among the different ones, and these."""
    texts = Texts.of(column, lower=True)
    letters = _LETTER[texts.data]
    starts, ends = texts.spans(~letters)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[letters])]
    found = pa.Array.from_buffers(pa.string(), len(starts), buffers).dictionary_encode()
    rows = np.repeat(np.arange(texts.count), np.diff(texts.first_of(starts)))
    return rows, found.indices.to_numpy(), found.dictionary


def _kept_terms(docs: DataFrame, least: int) -> DataFrame:
    """lang and term of each term that at least `least` documents of the language have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                langs = part.column("lang").dictionary_encode()
                row, code, terms = _terms(part.column("text"))
                once = np.unique(row * (len(terms) + 1) + code)
                row, code = np.divmod(once, len(terms) + 1)
                pair, n = np.unique(langs.indices.to_numpy()[row].astype(np.int64) * (len(terms) + 1) + code, return_counts=True)
                lang, code = np.divmod(pair, len(terms) + 1)
                columns = [langs.dictionary.take(pa.array(lang)), terms.take(pa.array(code)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "n"])

    found = docs.select("lang", "text").mapInArrow(run, "lang string, term string, n long")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("n")


def _perfect_hashes(terms: DataFrame) -> DataFrame:
    """Perfect hashes of each language's terms: lang, shard, the terms in order of their slots, and the stored hash."""
    terms = stage(terms, "kept-terms")
    # As many shards for every language as the largest one needs.
    most = terms.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    shard = F.pmod(F.xxhash64("term"), F.lit(-(-most // SHARD_TERMS))).cast("int")
    dealt = terms.select("lang", shard.alias("shard"), "term")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = PerfectHash(rows["term"].tolist())
        first = rows.iloc[0]
        return pd.DataFrame([{"lang": first["lang"], "shard": first["shard"], "terms": made.words.to_pylist(), "stored": pickle.dumps(made)}])

    return dealt.groupBy("lang", "shard").applyInPandas(build, "lang string, shard int, terms array<string>, stored binary")


def _recount(docs: DataFrame, hashes: list) -> DataFrame:
    """Occurrences per source and slot of the terms that `hashes` hold: lang, source, shard, slot and n."""
    shared = docs.sparkSession.sparkContext.broadcast([(r["lang"], r["shard"], bytes(r["stored"])) for r in hashes])
    names = ["lang", "source", "shard", "slot", "n"]

    def totals(filled: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source, shard), counts in filled.items():
            slot = np.flatnonzero(counts)
            keys = [pa.repeat(pa.scalar(v, t), len(slot)) for v, t in ((lang, pa.string()), (source, pa.string()), (shard, pa.int32()))]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(slot.astype(np.int32)), pa.array(counts[slot])], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, list] = {}
        for lang, shard, stored in shared.value:
            by_lang.setdefault(lang, []).append((shard, pickle.loads(stored)))
        filled: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                langs, sources = part.column("lang").dictionary_encode(), part.column("source").dictionary_encode()
                group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
                row, code, terms = _terms(part.column("text"))
                size = len(terms) + 1
                pair, n = np.unique(group[row] * size + code, return_counts=True)
                group, code = np.divmod(pair, size)
                lang, source = np.divmod(group, len(sources.dictionary) or 1)
                for k, name in enumerate(langs.dictionary.to_pylist()):
                    mine = lang == k
                    used, place = np.unique(code[mine], return_inverse=True)
                    asked = terms.take(pa.array(used))
                    for shard, known in by_lang.get(name, []):
                        slot = known.slots(asked)[place]
                        hit = slot >= 0
                        of, slot, times = source[mine][hit], slot[hit], n[mine][hit]
                        edges = np.flatnonzero(np.diff(of, prepend=-1))
                        for a, b in zip(edges, [*edges[1:], len(of)], strict=True):
                            key = (name, sources.dictionary[int(of[a])].as_py(), shard)
                            if key not in filled:
                                filled[key] = np.zeros(len(known.words), np.int64)
                            filled[key][slot[a:b]] += times[a:b]
                if sum(map(len, filled.values())) > HELD_SLOTS:
                    yield from totals(filled)
                    filled = {}
        yield from totals(filled)

    found = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, shard int, slot int, n long")
    return found.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def billionths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The whole number of billionths that `part` is of `whole`, exact for a whole below 9 * 10**15."""
    out = np.zeros(np.broadcast_shapes(part.shape, whole.shape), np.int64)
    for _ in range(3):
        digits, part = np.divmod(part * 1000, whole)
        out = out * 1000 + digits
    return out


def _compare(top: int):
    """A function for a block of slots: partial distances between sources, and each source's most raised terms."""

    def compare(counts: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        if counts.empty:
            return pd.DataFrame({c: [] for c in ("lang", "source", "other", "shard", "slot", "value")})
        names = sources["source"].tolist()
        slots, column = np.unique(counts["slot"].to_numpy(), return_inverse=True)
        n = np.zeros((len(names), len(slots)), np.int64)
        n[pd.Index(names).get_indexer(counts["source"]), column] = counts["n"]
        kept = sources["kept"].iloc[0]
        p = 1 + billionths(n + 1, sources["total"].to_numpy()[:, None] + kept)
        q = 1 + billionths(n.sum(axis=0) + 1, np.array(sources["lang_total"].iloc[0] + kept))
        out = []
        for i, name in enumerate(names):
            value = ((p[i] - p) ** 2 // p).sum(axis=1)
            out.append(pd.DataFrame({"source": name, "other": names, "slot": -1, "value": value}).drop(index=i))
            value = np.where((n[i] > 0) & (p[i] > q), (p[i] - q) ** 2 // q, -1)
            least = np.partition(value, -top)[-top] if len(value) > top else 0
            best = value >= max(least, 0)
            out.append(pd.DataFrame({"source": name, "other": None, "slot": slots[best], "value": value[best]}))
        return pd.concat(out).assign(lang=sources["lang"].iloc[0], shard=counts["shard"].iloc[0])

    return compare


def compare_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
    least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, pass_terms: int = PASS_TERMS,
) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source uses more than the language.

    Terms are runs of ASCII letters, in lower case, and of any characters beyond ASCII.
    A language keeps those that `least_documents` of its rows have. A term's share p of a
    source is 1 plus the billionths that its count plus 1 makes of all kept terms' counts
    plus their number; the difference to another share q is (p - q)^2 / q, rounded down.
    Returns lang, source, part, item, value and rank (from 1, by value and then item):
    part `pair` has every other source of the language with the sum over its kept terms,
    part `term` the `top_terms` terms with the largest difference to the language itself.

    Null texts, languages and sources count as empty ones. A row stored twice counts as two
    documents. Vocabularies beyond `pass_terms` terms take another pass over the texts for each as many.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    hashes = stage(_perfect_hashes(_kept_terms(docs, least_documents)), "perfect-hashes")
    sizes = hashes.select("lang", "shard", F.size("terms").alias("n")).orderBy("lang", "shard").toLocalIterator()
    batches: list[list] = [[]]
    held = 0
    for r in sizes:
        if held and held + r["n"] > pass_terms:
            batches.append([])
            held = 0
        batches[-1].append((r["lang"], r["shard"]))
        held += r["n"]
    counts = None
    for batch in batches:
        wanted = docs.sparkSession.createDataFrame(batch, "lang string, shard int")
        found = stage(_recount(docs, hashes.join(wanted, ["lang", "shard"]).select("lang", "shard", "stored").collect()), "term-counts")
        counts = found if counts is None else counts.unionByName(found)

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    groups = stage(groups, "sources")
    kept = hashes.groupBy("lang").agg(F.sum(F.size("terms")).alias("kept"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total")).join(kept, "lang")
    # One width for all languages, so that the counts need no join, which would gather each language in one task.
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    width = max(1, BLOCK_CELLS // most)
    blocks = counts.withColumn("block", F.expr(f"slot div {width}"))
    # Every block meets all sources of its language, also those that have none of its terms.
    places = hashes.select("lang", "shard", F.size("terms").alias("terms")).join(langs, "lang")
    places = places.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(terms - 1) div {width}"))))
    facing = groups.join(places.select("lang", "shard", "block", "kept", "lang_total"), "lang")
    key = ["lang", "shard", "block"]
    compared = blocks.groupBy(*key).cogroup(facing.groupBy(*key)).applyInPandas(
        _compare(top_terms), "lang string, source string, other string, shard int, slot int, value long"
    )
    compared = stage(compared, "source-differences")

    others = groups.select("lang", F.col("source").alias("other"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != other")
    sums = compared.where("slot < 0").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = pairs.join(sums, ["lang", "source", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value")
    )
    terms = hashes.select("lang", "shard", F.posexplode("terms").alias("slot", "item"))
    terms = compared.where("slot >= 0").join(terms, ["lang", "shard", "slot"])
    terms = terms.select("lang", "source", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)) for rows in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
