"""Byte-pair encoding and decoding of documents with a published vocabulary.

A text is cut into pieces (words with their leading space, numbers, punctuation,
white space). The distinct pieces of a slice of documents are encoded together:
their symbols lie in one flat array, each round looks up all neighbouring pairs by
binary search over the sorted merge pairs, and every piece merges its pair of
lowest rank. Ids are kept as binary columns of little-endian unsigned 32-bit
integers, which take no more room than the numbers themselves.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from docketflow.llm.texts import add_columns

# The published split pattern of the vocabulary.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.iinfo(np.int64).max
SLICE_BYTES = 1_500_000


def byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files write each byte: printable ones as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """Merge pairs sorted by key (left * size + right), and the bytes of every token."""

    size: int
    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    token_bytes: np.ndarray
    token_starts: np.ndarray
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a `tokenizers` JSON file of a byte-level vocabulary."""
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        ids = stored["model"]["vocab"]
        specials = {t["content"]: t["id"] for t in stored["added_tokens"]}
        size = max([*ids.values(), *specials.values()]) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        keys = np.array([ids[a] * size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        letters = byte_letters()
        texts = [b""] * size
        for token, i in ids.items():
            texts[i] = bytes(letters[c] for c in token) if token not in specials else token.encode()
        for token, i in specials.items():
            texts[i] = token.encode()
        byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            byte_ids[b] = ids[letter]
        return cls(
            size=size,
            keys=keys[order],
            ranks=order.astype(np.int64),
            merged=np.array([ids[a + b] for a, b in pairs], np.int64)[order],
            byte_ids=byte_ids,
            token_bytes=np.frombuffer(b"".join(texts), np.uint8),
            token_starts=np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64),
            specials=specials,
        )

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and where each piece starts."""
        raw = [b"\0" if p in self.specials else p.encode() for p in pieces]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        piece = np.repeat(np.arange(len(raw)), lengths)
        first = np.concatenate([[0], np.cumsum(lengths)])
        for i, p in enumerate(pieces):
            if p in self.specials:
                symbols[first[i]] = self.specials[p]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            at, rank = self._ranks(symbols, piece)
            starts = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            sizes = np.diff(np.append(starts, len(piece)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = lowest != NO_RANK
            if not live.all():
                done.append((piece[~live], symbols[~live]))
                symbols, piece, at, rank, lowest = (x[live] for x in (symbols, piece, at, rank, lowest))
            merge = np.flatnonzero(rank == lowest)
            if len(merge):
                # In a run such as "aaaa" the chosen pairs overlap: take every second, from the left.
                new_run = np.concatenate([[True], np.diff(merge) != 1])
                place = np.arange(len(merge))
                merge = merge[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
                symbols[merge] = self.merged[at[merge]]
                keep = np.ones(len(symbols), bool)
                keep[merge + 1] = False
                symbols, piece = symbols[keep], piece[keep]
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(raw) + 1, np.int64)
        piece, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(piece, kind="stable")], np.concatenate(
            [[0], np.cumsum(np.bincount(piece, minlength=len(raw)))]
        )

    def _ranks(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each symbol and its right neighbour in the piece: place among the merge pairs, and rank."""
        pair = np.full(len(symbols), -1, np.int64)
        pair[:-1] = np.where(piece[:-1] == piece[1:], symbols[:-1] * self.size + symbols[1:], -1)
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return at, np.where(self.keys[at] == pair, self.ranks[at], NO_RANK)

    def encode_flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin and the last one's end."""
        cut = regex.compile(PIECES).findall
        special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        pieces: list[str] = []
        ends = [0]
        for t in texts:
            if special and special.search(t):
                for part in special.split(t):
                    pieces.extend([part] if part in self.specials else cut(part))
            else:
                pieces.extend(cut(t))
            ends.append(len(pieces))
        codes, different = distinct(pieces)
        ids, starts = self.encode_pieces(different)
        lengths = (starts[1:] - starts[:-1])[codes]
        first = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return ids[spread(starts[:-1][codes], lengths, first)], first[np.array(ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        ids, first = self.encode_flat(texts)
        raw, edges = ids.astype("<u4").tobytes(), (first * 4).tolist()
        return [raw[a:b] for a, b in zip(edges, edges[1:], strict=False)]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text of each sequence of ids; bytes that form no character become U+FFFD."""
        flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
        lengths = (self.token_starts[1:] - self.token_starts[:-1])[flat]
        first = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        raw = self.token_bytes[spread(self.token_starts[flat], lengths, first)].tobytes()
        edges = first[np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int64)].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(edges, edges[1:], strict=False)]


def distinct(pieces: list[str]) -> tuple[np.ndarray, list[str]]:
    """The place of each piece among the different ones, and these."""
    found = pa.array(pieces, pa.string()).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary.to_pylist()


def spread(starts: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions of consecutive ranges: starts[i], starts[i] + 1, ... for lengths[i] each."""
    return np.repeat(starts - first[:-1], lengths) + np.arange(first[-1])


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary file, in `folder` or the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`df` with the column `ids`: the text's token ids; the text itself is dropped.

    Null and empty texts have no ids. Strings of special tokens in a text become those tokens.
    """
    make = lambda column: [pa.array(vocabulary.encode(column.fill_null("").to_pylist()), pa.binary())]
    rest = [c for c in df.columns if c != text]
    return add_columns(df, text, [(ids, T.BinaryType())], make, rest, SLICE_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """`df` with the column `text`: what the token ids in column `ids` spell; null ids give an empty text."""
    make = lambda column: [pa.array(vocabulary.decode(column.fill_null(b"").to_pylist()), pa.string())]
    return add_columns(df, ids, [(text, T.StringType())], make, None, 2 * SLICE_BYTES)


def encode_and_decode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`encode` and `decode` in one pass: `df` with `ids`, and with the text as these ids spell it."""

    def make(column: pa.Array) -> list:
        encoded = vocabulary.encode(column.fill_null("").to_pylist())
        return [pa.array(encoded, pa.binary()), pa.array(vocabulary.decode(encoded), pa.string())]

    rest = [c for c in df.columns if c != text]
    return add_columns(df, text, [(ids, T.BinaryType()), (text, T.StringType())], make, rest, SLICE_BYTES)
