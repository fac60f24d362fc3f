"""Language identification by compression.

A short dictionary of sample text stands for each language. A text is compressed
once with every dictionary, and the language whose dictionary saves most bytes
wins. Texts are compressed in blocks, so that a long text's own history never
outweighs the dictionary.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.texts import add_columns

UNKNOWN = "und"
# Documents per language that enter a dictionary, and characters taken from each, at any place in it.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARACTERS = 160
BLOCK_BYTES = 2048
# A lead over the second-best language below this share of its size counts as too narrow to accept.
NARROW = 0.01

_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_LETTER = regex.compile(r"\p{L}")


def normalize(text: str) -> bytes:
    """Lower-case letters with single spaces between words; digits and ASCII punctuation count as spaces."""
    return b" " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" "


def learn_dictionaries(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = SAMPLE_DOCUMENTS
) -> dict[str, bytes]:
    """Sample text of every language in `docs`, the most frequent language first.

    About `per_language` documents of each language are used, and a passage of each;
    a hash of the key chooses both. Rows without text or language teach nothing.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = known.groupBy(lang).agg(F.count(F.lit(1)).alias("_documents"))
    totals = {r[0]: r[1] for r in counts.collect()}
    start = F.pmod(F.xxhash64(F.col(key), F.lit("passage")), F.greatest(F.length(text) - SAMPLE_CHARACTERS, F.lit(1))) + 1
    passage = F.substring(F.col(text), start.cast("int"), F.lit(SAMPLE_CHARACTERS))
    chosen = (
        known.join(F.broadcast(counts), lang)
        .where(F.pmod(F.xxhash64(F.col(key), F.lit("dictionary")), F.col("_documents")) < per_language)
        .select(lang, F.col(key).alias("_key"), passage.alias("_sample"))
    )
    samples: dict[str, list[str]] = {name: [] for name in sorted(totals, key=lambda k: (-totals[k], k))}
    for r in sorted(chosen.collect(), key=lambda r: (str(r[1]), r[2])):
        samples[r[0]].append(r[2])
    return {name: b"".join(map(normalize, texts)) for name, texts in samples.items()}


class Identifier:
    """One compressor per language, each with that language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.names = list(dictionaries)
        settings = zstd.ZstdCompressionParameters(
            window_log=17, chain_log=16, hash_log=16, search_log=3, min_match=3, target_length=8,
            strategy=zstd.STRATEGY_LAZY, write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        self.compress = []
        for sample in dictionaries.values():
            d = zstd.ZstdCompressionDict(sample or b" " * 8, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(compression_params=settings)
            self.compress.append(zstd.ZstdCompressor(dict_data=d, compression_params=settings).compress)

    def identify(self, texts: Iterable[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and its lead: the share by which the second-best dictionary needs more bytes."""
        names, leads = [], []
        for text in texts:
            if not text or not self.names or not _LETTER.search(text):
                names.append(UNKNOWN)
                leads.append(0.0)
                continue
            raw = normalize(text)
            blocks = [raw[i : i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
            sizes = np.array([sum(len(c(b)) for b in blocks) for c in self.compress])
            best = int(np.argmin(sizes))
            second = np.delete(sizes, best).min() if len(sizes) > 1 else sizes[best]
            names.append(self.names[best])
            leads.append(float(1 - sizes[best] / second))
        return names, leads


def identify_languages(df: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """`df` without its text, with `lang_pred`, `score` (the lead, 0 to 1) and `accepted` (lead not narrow).

    A null text or one without letters is `und` with score 0; ties go to the
    language with more documents.
    """
    made: dict[str, Identifier] = {}

    def make(column: pa.Array) -> list:
        if not made:
            made["it"] = Identifier(dictionaries)
        names, leads = made["it"].identify(column.to_pylist())
        return [pa.array(names, pa.string()), pa.array(leads, pa.float64()), pa.array([x >= NARROW for x in leads])]

    fields = [("lang_pred", T.StringType()), ("score", T.DoubleType()), ("accepted", T.BooleanType())]
    return add_columns(df, text, fields, make, [c for c in df.columns if c != text])
