"""Licence scan: which paragraphs of a corpus state a licence, and which family.

A softmax regression over hashed words and word pairs rates every paragraph (a
line with a word) against the licence families below and an unknown class. A
prediction counts when its calibrated probability is high enough and the paragraph
shares enough word pairs with a template of the predicted family.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm import linear
from docketflow.llm.texts import Texts, add_columns, runs_of

UNKNOWN = "unknown"
# Short notices and opening sentences by licence family.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
        "Licensed under the 3-Clause BSD License.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for "
        "more details.",
        "Released under the GNU GPL v2 or later.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "Licensed under the MIT License.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright 2020 by the author. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}
# Sentences that use the vocabulary of licences without stating one.
LOOK_ALIKES = (
    "The driver showed a valid license to the officer.",
    "The city issued a business license to the shop last year.",
    "You need permission from the owner to park here.",
    "The public library opens at nine in the morning.",
    "Civil rights were the subject of the general debate.",
    "Seats are reserved for members of the association.",
    "The new version of the software was released in May.",
    "All members have the right to vote.",
)
BITS = 14
# Paragraphs of the corpus, at most about this many, that teach the unknown class.
SAMPLE_PARAGRAPHS = 2000
CONFIDENT = 0.5
SIMILAR = 0.6
_WORD = regex.compile(r"[\p{L}\p{N}]+")


def _plain(text: str) -> str:
    return " ".join(_WORD.findall(text.lower()))


def word_pairs(text: str) -> set[tuple[str, ...]]:
    """Neighbouring words of a text without case and punctuation; a single word stands alone."""
    words = _plain(text).split()
    return set(zip(words, words[1:], strict=False)) or {(w,) for w in words}


def template_similarity(text: str, family: str) -> float:
    """Largest share of a template's word pairs that the paragraph has, over the family's templates."""
    have = word_pairs(text)
    return max((len(have & pairs) / len(pairs) for pairs in map(word_pairs, TEMPLATES.get(family, ()))), default=0.0)


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words and pairs by paragraph: features, values, first feature, paragraph starts and ends."""
    starts, ends = texts.words()
    lines, line_ends = texts.lines()
    first = np.searchsorted(starts, np.append(lines, len(texts.data)))
    full = np.diff(first) > 0
    lines, line_ends = lines[full], line_ends[full]
    first = np.searchsorted(starts, np.append(lines, len(texts.data)))
    words = texts.hashes(texts.prefix_hashes(), starts, ends)
    pairs = (runs_of(words, 2) >> np.uint64(64 - BITS)).astype(np.int64) + (1 << BITS)
    pairs[first[1:] - 1] = 2 << BITS
    index = np.stack([(words >> np.uint64(64 - BITS)).astype(np.int64), pairs], axis=1).ravel()
    value = np.repeat(1 / np.sqrt(np.maximum(np.diff(first), 1)), np.diff(first) * 2)
    return index, value, first * 2, lines, line_ends


@dataclass(frozen=True)
class LicenceModel:
    """Weights by hashed feature and class; class 0 is unknown."""

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    factor: float


def _examples() -> tuple[list[str], list[int]]:
    """Training paragraphs from the templates: whole, cut at either end, and with surrounding words."""
    texts, classes = [], []
    for c, notices in enumerate([LOOK_ALIKES, *TEMPLATES.values()]):
        for notice in notices:
            words = notice.split()
            cuts = [words, words[: max(3, len(words) * 3 // 4)], words[len(words) // 4 :]]
            cuts += [["Copyright", "2019", "Example", "Press."] + words, ["Notice:"] + words, words + ["See", "LICENSE."]]
            if c == 0:
                cuts = [words, words[2:], words[:-2]]
            texts.extend(" ".join(w) for w in cuts)
            classes.extend([c] * len(cuts))
    return texts, classes


def train(docs: DataFrame, text: str = "text", key: str = "doc_id", paragraphs: int = SAMPLE_PARAGRAPHS) -> LicenceModel:
    """Fit the classifier on the templates, with a bounded sample of corpus paragraphs as unknown text.

    Sampled paragraphs that resemble a template do not teach the unknown class.
    Every fourth example is held out to calibrate the probabilities.
    """
    total = docs.count()
    chosen = docs.where(F.pmod(F.xxhash64(F.col(key), F.lit("licences")), F.lit(max(total, 1))) < paragraphs)
    line = F.expr(f"try_element_at(split(`{text}`, '\\n'), cast(1 + pmod(hash(`{key}`), size(split(`{text}`, '\\n'))) as int))")
    sample = sorted(r[0] for r in chosen.select(line).collect() if r[0])
    sample = [s for s in sample if max(template_similarity(s, f) for f in TEMPLATES) < SIMILAR / 2]
    texts, classes = _examples()
    texts = [_plain(t) for t in [*texts, *sample]]
    y = np.array([*classes, *[0] * len(sample)])
    keep = np.array([bool(t) for t in texts])
    texts, y = [t for t in texts if t], y[keep]
    index, value, first, _, _ = _features(Texts.of(pa.array(texts)))
    held_out = np.arange(len(y)) % 4 == 1

    def part(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mine = np.repeat(rows, np.diff(first))
        return index[mine], value[mine], np.concatenate([[0], np.cumsum(np.diff(first)[rows])])

    size = (2 << BITS) + 1
    weights, bias = linear.fit(*part(~held_out), y[~held_out], size, len(TEMPLATES) + 1, steps=60)
    weights[-1] = 0
    factor = linear.calibrate(linear.scores(weights, *part(held_out)) + bias, y[held_out])
    weights, bias = linear.fit(*part(np.ones(len(y), bool)), y, size, len(TEMPLATES) + 1, steps=60)
    weights[-1] = 0
    return LicenceModel([UNKNOWN, *TEMPLATES], weights.astype(np.float32), bias, factor)


def scan_texts(texts: list[str | None], model: LicenceModel) -> list[list[dict]]:
    """The licence statements of each text: line number from 1, family, probability and template similarity.

    Each line is judged by itself, and so is each paragraph of several lines, since
    licence texts are often wrapped. A line in a paragraph of the same family is not repeated.
    """
    out: list[list[dict]] = [[] for _ in texts]
    parts = [_parts(t) if t else [] for t in texts]
    flat = Texts.of(pa.array(["\n".join(_plain(part) for part, _, _ in p) for p in parts], pa.string()))
    index, value, first, starts, _ = _features(flat)
    if not len(starts):
        return out
    chance = linear.softmax(model.factor * (linear.scores(model.weights, index, value, first) + model.bias))
    best = chance.argmax(axis=1)
    for p in np.flatnonzero((best > 0) & (chance.max(axis=1) >= CONFIDENT)):
        owner = int(np.searchsorted(flat.offsets, starts[p], side="right") - 1)
        begin = int(flat.offsets[owner])
        part, line, last = parts[owner][int((flat.data[begin : starts[p]] == 0x0A).sum())]
        family = model.families[best[p]]
        similarity = template_similarity(part, family)
        if similarity >= SIMILAR and not any(s["licence"] == family and s["line"] <= line <= s["last"] for s in out[owner]):
            found = {"line": line, "licence": family, "probability": float(chance[p].max()), "similarity": similarity}
            out[owner].append(found | {"last": last})
    return [sorted(({k: v for k, v in s.items() if k != "last"} for s in found), key=lambda s: s["line"]) for found in out]


def _parts(text: str) -> list[tuple[str, int, int]]:
    """Paragraphs of several lines, which blank lines part, then all lines: text, first and last line from 1."""
    lines = text.split("\n")
    paragraphs, start = [], 0
    for i in range(len(lines) + 1):
        if i == len(lines) or not lines[i].strip():
            if i - start > 1:
                paragraphs.append((" ".join(lines[start:i]), start + 1, i))
            start = i + 1
    return paragraphs + [(line, i, i) for i, line in enumerate(lines, 1)]


def scan(df: DataFrame, model: LicenceModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`df` with the column `licences`: an array of the licence statements found in each whole text.

    Null and empty texts have none.
    """
    found = T.StructType(
        [
            T.StructField("line", T.IntegerType()),
            T.StructField("licence", T.StringType()),
            T.StructField("probability", T.DoubleType()),
            T.StructField("similarity", T.DoubleType()),
        ]
    )
    arrow = pa.list_(
        pa.struct([("line", pa.int32()), ("licence", pa.string()), ("probability", pa.float64()), ("similarity", pa.float64())])
    )
    make = lambda column: [pa.array(scan_texts(column.to_pylist(), model), arrow)]
    return add_columns(df, text, [("licences", T.ArrayType(found))], make, keep)
