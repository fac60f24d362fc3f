"""Quality rules: text statistics and a trained classifier decide which documents stay.

The classifier is a logistic regression over hashed word and character n-grams,
trained on labelled documents and calibrated on labelled documents held out from
training. A document's score is the mean weight of its n-grams of each kind, so
whole texts of any length are scored in one pass over flat byte arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm import linear
from docketflow.llm.texts import Texts, add_columns, mix, runs_of

# Hash bits of each of the four kinds of n-gram: words, word pairs, 3 and 5 bytes.
BITS = 14
KINDS = 4
# At most about this many labelled documents train and calibrate the classifier.
TRAINING_DOCUMENTS = 1500
# Documents with a lower calibrated probability of good quality go.
KEEP_FROM = 0.5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return (total[first[1:]] - total[first[:-1]]).astype(np.int64)


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts equal hashes of one text together, and which sorted entries equal their predecessor."""
    key = mix(hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(key, kind="stable")
    key = key[order]
    return order, np.concatenate([[False], key[1:] == key[:-1]]) if len(key) else np.zeros(0, bool)


def statistics(texts: Texts) -> list[np.ndarray]:
    """The five counts of each text, in the order of STATISTICS."""
    starts, ends = texts.words()
    first = texts.first_of(starts)
    n_words = np.diff(first)
    in_word = np.zeros(len(texts.data) + 1, np.int8)
    in_word[starts] += 1
    np.subtract.at(in_word, ends, 1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    characters = in_word & ((texts.data & 0xC0) != 0x80)
    prefix = texts.prefix_hashes()

    line_starts, line_ends = texts.lines()
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = np.searchsorted(texts.offsets, line_starts, side="right") - 1
    order, same = _repeats(texts.hashes(prefix, line_starts, line_ends), line_owner)
    n_dup_lines = np.bincount(line_owner[order][same], minlength=texts.count)

    owner = np.repeat(np.arange(texts.count), n_words)
    windows = np.flatnonzero(np.arange(len(starts)) + WINDOW <= first[1:][owner])
    order, same = _repeats(runs_of(texts.hashes(prefix, starts, ends), WINDOW)[windows], owner[windows])
    twice = same | np.append(same[1:], False)
    cover = np.zeros(len(starts) + 1, np.int64)
    at = windows[order[twice]]
    np.add.at(cover, at, 1)
    np.subtract.at(cover, at + WINDOW, 1)
    repeated = np.cumsum(cover[:-1]) > 0
    return [
        n_words.astype(np.int64),
        _per_text(characters, texts.offsets),
        _per_text(_SYMBOL[texts.data], texts.offsets),
        n_dup_lines.astype(np.int64),
        _per_text(repeated, first),
    ]


def features(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram, hashed features in text order and where each text's begin.

    Feature 2**BITS of a kind stands for n-grams that would reach beyond the text;
    it never has a weight.
    """
    starts, ends = texts.words()
    first = texts.first_of(starts)
    words = texts.hashes(texts.prefix_hashes(), starts, ends)
    pairs = runs_of(words, 2) >> np.uint64(64 - BITS)
    pairs[first[1:][np.diff(first) > 0] - 1] = 1 << BITS
    out = [((words >> np.uint64(64 - BITS)).astype(np.int64), first), (pairs.astype(np.int64), first)]
    data = texts.data.astype(np.uint64)
    for n in (3, 5):
        grams = np.zeros(len(data), np.uint64)
        for k in range(min(n, len(data))):
            grams[: len(data) - k] += data[k:] << np.uint64(8 * k)
        grams = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
        for k in range(1, n):
            cut = texts.offsets[1:] - k
            grams[cut[cut >= texts.offsets[:-1]]] = 1 << BITS
        out.append((grams.astype(np.int64), texts.offsets))
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights by kind and hashed n-gram, intercept, and the calibration factor on the score."""

    weights: np.ndarray
    bias: float
    factor: float

    def probability(self, texts: Texts) -> np.ndarray:
        """Calibrated probability of good quality of each text."""
        z = np.full(texts.count, self.bias)
        for weights, (index, first) in zip(self.weights, features(texts), strict=True):
            total = np.concatenate([[0.0], np.cumsum(weights[index])])
            z += (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-np.clip(self.factor * z, -50, 50)))


def _sparse(column: pa.Array) -> list:
    """Each text's distinct features with their share of the text's n-grams, as binary columns."""
    texts = Texts.of(column)
    made = features(texts)
    indexes, values = [], []
    for i in range(texts.count):
        index, value = [], []
        for kind, (feature, first) in enumerate(made):
            found, times = np.unique(feature[first[i] : first[i + 1]], return_counts=True)
            index.append(found + kind * ((1 << BITS) + 1))
            value.append(times / max(1, times.sum()))
        indexes.append(np.concatenate(index).astype("<i4").tobytes())
        values.append(np.concatenate(value).astype("<f4").tobytes())
    return [pa.array(indexes, pa.binary()), pa.array(values, pa.binary())]


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> QualityModel | None:
    """Fit and calibrate the classifier on about `documents` labelled documents.

    `labels` has doc_id and quality (1 good, 0 bad; null is ignored). Every fifth
    sampled document is held out for calibration. Returns None when the labels do
    not hold both classes.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    total = known.count()
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(max(total, 1))) < documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    fields = [("_index", T.BinaryType()), ("_value", T.BinaryType())]
    found = add_columns(rows, "text", fields, _sparse, ["doc_id", "quality"]).collect()
    found.sort(key=lambda r: (r.doc_id, r.quality, bytes(r._index)))
    classes = np.array([int(r.quality > 0) for r in found], np.int64)
    held_out = np.arange(len(found)) % 5 == 0
    if len(set(classes[~held_out])) < 2:
        return None

    def stack(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        index = [np.frombuffer(found[i]._index, "<i4") for i in rows]
        value = [np.frombuffer(found[i]._value, "<f4") for i in rows]
        first = np.concatenate([[0], np.cumsum([len(x) for x in index])])
        return np.concatenate(index), np.concatenate(value), first

    size = (1 << BITS) + 1
    weights, bias = linear.fit(*stack(np.flatnonzero(~held_out)), classes[~held_out], KINDS * size, 2, steps=60)
    w, b = weights[:, 1] - weights[:, 0], bias[1] - bias[0]
    w = w.reshape(KINDS, size)
    w[:, -1] = 0
    z = linear.scores(w.reshape(-1, 1), *stack(np.flatnonzero(held_out))) + b
    factor = linear.calibrate(np.concatenate([np.zeros_like(z), z], axis=1), classes[held_out])
    return QualityModel(w.astype(np.float32), float(b), factor)


def judge(df: DataFrame, model: QualityModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`df` with the text statistics, `quality` (probability), `base_failed` and `kept`.

    A document fails the base rules with fewer than 20 words, or when over 30 % of
    its words lie in runs of eight words that occur again in it. Of the others,
    those stay that the classifier rates at KEEP_FROM or better; without a model
    all of them stay. Null and empty texts have no words and fail.
    """

    def make(column: pa.Array) -> list:
        texts = Texts.of(column)
        counts = statistics(texts)
        quality = model.probability(texts) if model else np.ones(texts.count)
        failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED_PERCENT * counts[0])
        return [*counts, quality, failed, ~failed & (quality >= KEEP_FROM)]

    fields = [(n, T.LongType()) for n in STATISTICS]
    fields += [("quality", T.DoubleType()), ("base_failed", T.BooleanType()), ("kept", T.BooleanType())]
    return add_columns(df, text, fields, make, keep)
