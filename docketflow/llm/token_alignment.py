"""Align the tokens of two tokenizers over the same texts, and count which tokens stand for each other.

Both tokenizers spell a text byte for byte, so their tokens meet wherever two of them end
at one byte. The end positions are two sorted arrays. While tokens pair up one to one, the
arrays are equal at the current shift between their indices, and such stretches are jumped
by probing slices of doubling length. Where they differ, the smaller end is advanced until
both meet again, which gives a group of several tokens and a new shift.

No token of either side crosses the start of a word, so the different words of a slice of
texts are aligned once each. Two tokens are linked when their byte ranges overlap. A first
pass counts the linked id pairs of the corpus, of which there are few compared with the
links; a second one brings these counts back to each text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.byte_pairs import PIECES, Vocabulary, distinct, spread, vocabulary_path
from docketflow.llm.staging import stage
from docketflow.llm.texts import add_columns, slices
from docketflow.session import ship_package

SLICE_BYTES = 5_000_000
# Pairs whose counts are sent to the workers at once, and pairs a task gathers before it passes them on.
TABLE_PAIRS = 4_000_000
TASK_PAIRS = 2_000_000
SPACE = "▁"
# A word, with the white space before it, starts where a space follows another character.
WORD_START = re.compile(r"(?<=\S)(?= )")


class Tokens:
    """Tokens of many words: ids in one array, where each word's begin, and the bytes that the ids stand for."""

    def __init__(self, found: list[list[int]], names: list[bytes]):
        self.first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))]).astype(np.int64)
        self.ids = np.fromiter(chain.from_iterable(found), np.int64, int(self.first[-1]))
        self.names = names

    def spelled(self) -> pa.Array:
        """The bytes of each word."""
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, self.names), np.int64, len(self.names)))])
        size = np.diff(ends)[self.ids]
        at = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        data = np.frombuffer(b"".join(self.names), np.uint8)[spread(ends[:-1][self.ids], size, at)]
        offsets = at[self.first].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class Aligner:
    """Two tokenizers. Strings of special tokens in a text are plain text to both."""

    def __init__(self, first: Vocabulary, model: str):
        """A byte-level vocabulary whose ids follow its merges, and the path of a sentencepiece model with byte fallback."""
        starts, raw = first.token_starts.tolist(), first.token_bytes.tobytes()
        self.first_names = [raw[a:b] for a, b in zip(starts, starts[1:], strict=False)]
        if (np.diff(first.merged[np.argsort(first.ranks)]) <= 0).any():
            raise ValueError("the ids of the first vocabulary do not follow its merges")
        ranks = {n: i for i, n in enumerate(self.first_names) if i not in first.specials.values()}
        self.first = tiktoken.Encoding("first", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=model)
        names = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", n) for n in names):
            raise ValueError(f"{model} has pieces that go on after a space")
        self.second_names = [
            bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)
        ]
        self.space = self.second.piece_to_id(SPACE)

    def encode(self, words: list[str]) -> tuple[Tokens, Tokens]:
        """Both tokenizers' tokens of words that start with a space."""
        a = list(map(self.first.encode_ordinary, words))
        # The second one adds the first space itself, but not to an empty text.
        b = [x or [self.space] for x in self.second.encode([w[1:] for w in words], num_threads=1)]
        return Tokens(a, self.first_names), Tokens(b, self.second_names)


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where two sorted lists of end positions meet: the index after each common end, in `a` and in `b`.

    Both lists end at the same position.
    """
    i = j = 0
    after_a, after_b, runs = [], [], []
    while i < len(a):
        x, y = a[i], b[j]
        start = i
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i, j = i + 1, j + 1
        after_a.append(i)
        after_b.append(j)
        if i - start == 1:
            # From here on tokens may meet one to one: probe how far.
            start, step = i, 1
            while i < len(a) and a[i : i + step] == b[j : j + step]:
                i, j, step = i + step, j + step, 2 * step
            while step > 1:
                step //= 2
                if i < len(a) and a[i : i + step] == b[j : j + step]:
                    i, j = i + step, j + step
            # The last probe may reach beyond the end.
            runs.append(1 + min(i, len(a)) - start)
        else:
            runs.append(1)
    runs = np.array(runs, np.int64)
    first = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    return spread(np.array(after_a, np.int64), runs, first), spread(np.array(after_b, np.int64), runs, first)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values from each bound to the next."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


class Slice:
    """The aligned different words of some texts, and the texts as numbers of these words."""

    def __init__(self, aligner: Aligner, column: pa.Array):
        words: list[str] = []
        ends = [0]
        for t in column.fill_null("").to_pylist():
            if t:
                words.extend(WORD_START.split(" " + t))
            ends.append(len(words))
        self.codes, different = distinct(words)
        self.ends = np.array(ends)
        a, b = aligner.encode(different)
        same = pc.equal(b.spelled(), pa.array(different, pa.string()).cast(pa.binary())).to_numpy(zero_copy_only=False)
        # A text with a word that the second tokenizer spells otherwise has no tokens.
        self.exact = _sums(~same[self.codes], self.ends) == 0
        self.n_a, self.n_b = (np.where(same, np.diff(x.first), 0) for x in (a, b))
        self.a, self.b = (x.ids[np.repeat(same, np.diff(x.first))] for x in (a, b))
        self.first_a, self.first_b = (np.concatenate([[0], np.cumsum(n)]) for n in (self.n_a, self.n_b))
        size_a, size_b = (np.fromiter(map(len, x.names), np.int64, len(x.names)) for x in (a, b))
        self.end_a, self.end_b = np.cumsum(size_a[self.a]), np.cumsum(size_b[self.b])
        self._link(len(aligner.second_names))

    def _link(self, seconds: int) -> None:
        """Find the id pair of each link, first id * `seconds` + second id, and where the links of each word begin.

        Every stretch between two neighbouring ends, of whichever side, lies in one
        token of each side, and these two are linked.
        """
        size = int(self.end_a[-1]) if len(self.a) else 0
        ends = np.zeros((2, size + 1), np.int32)
        ends[0, self.end_a] = ends[1, self.end_b] = 1
        stretch = np.flatnonzero(ends[0] | ends[1])
        token_a, token_b = (np.cumsum(e)[stretch] - e[stretch] for e in ends)
        self.pairs = self.a[token_a] * seconds + self.b[token_b]
        word_end = np.concatenate([[0], self.end_a])[self.first_a]
        self.first_link = np.searchsorted(stretch, word_end, "right")
        self.n_links = np.diff(self.first_link)

    def align(self) -> None:
        """Find the groups: where they end on either side, and how many each word has."""
        self.after_a, self.after_b = common_ends(self.end_a.tolist(), self.end_b.tolist())
        self.n_groups = np.diff(np.searchsorted(self.after_a, self.first_a, "right"))

    def written(self) -> list[str]:
        """Each word's groups: first ids, a bar, second ids, a semicolon."""
        last_a, last_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        last_a[self.after_a - 1] = last_b[self.after_b - 1] = True
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        out = np.empty(len(self.a) + len(self.b), dtype=object)
        for ids, last, mark, place in (
            (self.a, last_a, "|", np.concatenate([[0], self.after_b])[group_a]),
            (self.b, last_b, ";", self.after_a[group_b]),
        ):
            known, codes = np.unique(ids * 2 + last, return_inverse=True)
            out[np.arange(len(ids)) + place] = np.array([f"{k >> 1}{mark if k & 1 else ','}" for k in known.tolist()], dtype=object)[codes]
        out, edges = out.tolist(), (self.first_a + self.first_b).tolist()
        return ["".join(out[x:y]) for x, y in zip(edges, edges[1:], strict=False)]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value of each word over the words of each text."""
        return np.where(self.exact, _sums(values[self.codes], self.ends), 0)

    def texts(self, written: list[str]) -> list[str]:
        """Each text's groups, without the last semicolon."""
        words, ends = np.array(written, dtype=object)[self.codes].tolist() if written else [], self.ends.tolist()
        return ["".join(words[x:y])[:-1] if good else "" for x, y, good in zip(ends, ends[1:], self.exact, strict=False)]


def load_aligner(folder: str | None = None) -> Aligner:
    """The default vocabularies, in `folder` or the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Aligner(Vocabulary.load(vocabulary_path(folder)), os.path.join(folder, "piece_bpe_32k.model"))


def count_pairs(docs: DataFrame, aligner: Aligner, text: str = "text") -> DataFrame:
    """Links of each id pair over all texts: pair, n, and best (no pair of the same second id has more)."""
    ship_package(docs.sparkSession)

    def batch_of(pair: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n = np.zeros((2, 0), np.int64)
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                found = Slice(aligner, part.column(text))
                used = np.repeat(found.exact, np.diff(found.ends))
                times = np.bincount(found.codes[used], minlength=len(found.n_links))
                both, codes = np.unique(np.concatenate([pair, found.pairs]), return_inverse=True)
                sums = np.zeros(len(both), np.int64)
                np.add.at(sums, codes, np.concatenate([n, np.repeat(times, found.n_links)]))
                pair, n = both[sums > 0], sums[sums > 0]
                if len(pair) > TASK_PAIRS:
                    yield batch_of(pair, n)
                    pair, n = pair[:0], n[:0]
        yield batch_of(pair, n)

    seconds = len(aligner.second_names)
    found = docs.select(text).mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = stage(found, "token-pairs").withColumn("second", F.col("pair") % seconds)
    most = found.groupBy("second").agg(F.max("n").alias("most"))
    return stage(found.join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "token-pair-counts")


def align_tokens(
    docs: DataFrame, aligner: Aligner, text: str = "text", keep: list[str] | None = None, table_pairs: int = TABLE_PAIRS
) -> DataFrame:
    """The columns `keep` (default all but the text) with the alignment of each text, which is read after one space.

    Adds n_a and n_b (tokens), n_groups, groups (ids as `a1,a2|b1;a3|b2,b3`), n_links,
    count_sum and n_best. A link's count is the number of links that its two ids have in
    all texts; count_sum adds these up over a text's links, and n_best is how many of them
    have the highest count of their second id. Texts that are null, empty or not spelled
    exactly by both tokenizers have no tokens. Input columns with these names are replaced.

    The counts reach the workers in tables of about `table_pairs` pairs. As a rule there is
    one, since the ids that overlap in real texts are soon all known; each further one
    takes another pass over a stored copy of the texts.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    counts = count_pairs(docs, aligner, text)
    tables = max(1, -(-counts.count() // table_pairs))
    fields = [(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] + [("groups", T.StringType())]
    names = [n for n, _ in fields]
    rows = docs.select(F.struct(*[c for c in keep if c not in names]).alias("kept"), F.col(text).alias("text"), F.array(F.lit(0), F.lit(0)).cast("array<long>").alias("so_far"))
    for i in range(tables):
        make = _with_counts(aligner, counts.where(F.pmod(F.xxhash64("pair"), F.lit(tables)) == i))
        more = i + 1 < tables
        found = add_columns(rows, "text", fields, make, ["kept", "so_far", *(["text"] if more else [])], SLICE_BYTES)
        sums = {n: F.col(n) + F.col("so_far")[k] for k, n in enumerate(("n_best", "count_sum"))}
        if more:
            rows = stage(found.select("kept", "text", F.array(*sums.values()).alias("so_far")), "aligned-texts")
    return found.withColumns(sums).select("kept.*", *names)


def _with_counts(aligner: Aligner, counts: DataFrame):
    """A function for a slice of texts: the alignment, with what one table of pair counts adds to each text."""
    table = counts.toArrow().sort_by("pair")
    columns = table["pair"].to_numpy(), table["n"].to_numpy(), table["best"].to_numpy().astype(bool)
    shared = counts.sparkSession.sparkContext.broadcast(columns)

    def make(column: pa.Array) -> list:
        known, n, best = shared.value
        found = Slice(aligner, column)
        found.align()
        total = bests = np.zeros(len(found.pairs), np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, found.pairs), len(known) - 1)
            hit = known[at] == found.pairs
            total, bests = n[at] * hit, best[at] & hit
        sums = (found.n_a, found.n_b, found.n_groups, found.n_links, _sums(bests, found.first_link), _sums(total, found.first_link))
        return [*(found.per_text(x) for x in sums), pa.array(found.texts(found.written()), pa.string())]

    return make
