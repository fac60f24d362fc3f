"""Words, lines and word runs of many texts at once, over the bytes of an Arrow column.

A batch of texts is one flat array of UTF-8 bytes with the offset of each text.
Word and line boundaries are ASCII characters, which never occur inside a longer
UTF-8 sequence, so everything here works on bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from docketflow.session import ship_package

# Texts are handled in slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 250_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit hashes over all output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return of(_BASE), of(_INVERSE)


class Texts:
    """A slice of texts: `data` holds their bytes, text i being data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        self.count = len(offsets) - 1

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Texts:
        """Texts of an Arrow string column; null counts as empty."""
        column = column.cast(pa.large_string()).fill_null("")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
        return cls(data, offsets - offsets[0], lower)

    def spans(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes outside `gap`, never across two texts."""
        inside = ~gap
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.ones(len(inside), dtype=bool)
        before[1:] = gap[:-1]
        after = np.ones(len(inside), dtype=bool)
        after[:-1] = gap[1:]
        starts = np.flatnonzero(inside & (before | edge[:-1]))
        return starts, np.flatnonzero(inside & (after | edge[1:])) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words: runs of bytes other than space and control white space."""
        return self.spans(_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all lines that are not empty."""
        return self.spans(self.data == 0x0A)

    def first_of(self, starts: np.ndarray) -> np.ndarray:
        """For sorted positions, the index of each text's first one, and their number at the end."""
        return np.searchsorted(starts, self.offsets)

    def prefix_hashes(self) -> np.ndarray:
        """Running sums from which `hashes` gets the hash of any span."""
        size = 1 << max(10, int(len(self.data)).bit_length())
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers(size)[0][: len(self.data)], out=out[1:])
        return out

    def hashes(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes."""
        size = 1 << max(10, int(len(self.data)).bit_length())
        return mix((prefix[ends] - prefix[starts]) * _powers(size)[1][starts] + (ends - starts).astype(np.uint64))


def runs_of(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words that start at each word; meaningless where fewer follow."""
    out = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        out[: len(words) - k] += words[k:] * (_BYTE_VALUES[k] | np.uint64(1))
    return mix(out)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of `batch` whose texts have about `limit` bytes; a longer text comes alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    start, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and total + n > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if len(sizes) > start:
        yield batch.slice(start)


def add_columns(
    df: DataFrame,
    text: str,
    fields: list[tuple[str, T.DataType]],
    make: Callable[[pa.Array], list],
    keep: list[str] | None = None,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """`df` with new columns that `make` computes from slices of the column `text`.

    `keep` names the input columns to return (default all); a new column replaces
    an input column of the same name.
    """
    ship_package(df.sparkSession)
    names = [n for n, _ in fields]
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    schema = T.StructType([*(df.schema[c] for c in kept), *(T.StructField(n, t) for n, t in fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, limit):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in make(part.column(text))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *made], names=[*kept, *names])

    return df.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)
