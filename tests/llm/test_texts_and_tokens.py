"""Whole-text operators against plain versions: counts, tokens, personal data, languages, quality, licences."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docketflow.llm import byte_pairs, languages, licences, personal_data, quality
from docketflow.llm.texts import Texts

ODD = [None, "", " \n\t ", "a", "one\n\none\n one", "é b\n\né b", "x y " * 60, "a" * 30_000, "🙂 漢字 <|endoftext|> don't"]


def documents(spark, texts, more: str = ""):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.select("*", F.expr(more)) if more else df


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered, seen, repeats = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        covered |= set(range(i, i + 8)) if times[w] > 1 else set()
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)


def test_statistics_equal_a_plain_count():
    r = random.Random(1)
    texts = [*ODD, *("".join(r.choices("ab é\n*#", k=r.randrange(400))) for _ in range(200))]
    got = zip(*(c.tolist() for c in quality.statistics(Texts.of(pa.array(texts, pa.string())))), strict=True)
    assert list(got) == [plain_statistics(t) for t in texts]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary.load(byte_pairs.vocabulary_path())


def test_tokens_equal_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    r = random.Random(2)
    texts = [t or "" for t in ODD]
    texts += ["".join(chr(c) for c in r.choices(range(1, 0x3000), k=60)) for _ in range(300)]
    ids = vocabulary.encode(texts)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == want
    assert vocabulary.decode(ids) == texts


def test_encoding_and_decoding_is_a_round_trip_in_spark(spark, vocabulary):
    docs = documents(spark, ODD, "'kept' AS token_ids")
    back = byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r.text for r in back] == [t or "" for t in ODD]
    assert byte_pairs.encode_and_decode(docs, vocabulary).orderBy("doc_id").select(*back[0].__fields__).collect() == back


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return True


def test_base_spans_equal_the_plain_patterns_and_the_model_adds_others(spark):
    r = random.Random(3)
    # Made-up addresses and numbers.
    texts = [None, "", "a@b.cc_d@e.ff", "é🙂 1.2.3.4 999.1.2.3.4", "+49 (30) 1234-567", "4111 1111 1111 1111", "9" * 20_000]
    texts += ["".join(r.choices("0123456789123.@+- ()ab_é", k=60)) for _ in range(500)]
    texts += ["please call 503-555-0123 now", "order 12 of 3 parts on page 1234567"]
    model = personal_data.train(spark)
    rows = personal_data.find_personal_data(documents(spark, texts, "1 AS spans"), model)
    rows = rows.select("doc_id", personal_data.written("base_spans").alias("base"), personal_data.written("spans").alias("spans"))
    got = {x.doc_id: x for x in rows.collect()}
    for i, t in enumerate(texts):
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, t or "") if passes(k, m[0])]
        assert got[i].base == ",".join(want)
        assert set(want) <= set(filter(None, got[i].spans.split(",")))
    assert got[len(texts) - 2].spans == "phone:12:24"
    assert got[len(texts) - 1].spans == ""


def sentence(r, words, n=60):
    return " ".join(r.choices(words, k=n)) + "."


ENGLISH = "the of and to in that was with for this from have they were which would there their about other".split()
GERMAN = "der die und das nicht mit sich auf eine werden haben nach auch einer über unter zwischen während durch".split()


def test_languages_are_told_apart_on_held_out_texts(spark):
    r = random.Random(4)
    rows = [(i, sentence(r, GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(300)]
    rows += [(1000, None, "en"), (1001, "12 + 3 🙂", "de"), (1002, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = languages.learn_dictionaries(df.where("doc_id % 5 != 0"))
    found = {x.doc_id: x for x in languages.identify_languages(df, learned).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[:300:5]) >= 58
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert all(0 <= x.score <= 1 for x in found.values())
    nothing = languages.learn_dictionaries(df.limit(0))
    assert {x.lang_pred for x in languages.identify_languages(df, nothing).collect()} == {"und"}


def test_quality_model_keeps_clean_held_out_texts(spark):
    r = random.Random(5)
    junk = [w.upper() + "!!" for w in ENGLISH]
    rows = [(i, sentence(r, ENGLISH if i % 3 else junk), int(i % 3 > 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs, labels = df.select("doc_id", "text"), df.where("doc_id < 400").select("doc_id", "quality", F.lit(0).alias("toxic"))
    model = quality.train(docs, labels)
    judged = {x.doc_id: x for x in quality.judge(docs, model).collect()}
    right = [judged[i].kept == bool(good) for i, _, good in rows[400:]]
    assert sum(right) >= 0.97 * len(right)
    assert quality.train(docs, labels.where("quality = 1")) is None
    odd = quality.judge(documents(spark, ODD, "'x' AS kept"), None).orderBy("doc_id").collect()
    assert [x.base_failed for x in odd] == [n < 20 or 100 * c > 30 * n for n, _, _, _, c in map(plain_statistics, ODD)]


# Standard notices in their usual line-wrapped form.
WRAPPED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "GPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
}


def test_wrapped_licences_are_found_as_paragraphs(spark):
    r = random.Random(8)
    texts = [f"{sentence(r, ENGLISH)}\n\n{notice}\n\n{sentence(r, ENGLISH)}" for notice in WRAPPED.values()]
    docs = documents(spark, [*texts, *(sentence(r, ENGLISH) + "\n" + sentence(r, ENGLISH) for _ in range(40))])
    found = {x.doc_id: [(s.line, s.licence) for s in x.licences] for x in licences.scan(docs, licences.train(docs)).collect()}
    assert [found[i] for i in range(len(texts))] == [[(3, family)] for family in WRAPPED]
    assert not any(found[i] for i in range(len(texts), len(found)))


def test_licence_statements_are_found_by_line(spark):
    r = random.Random(6)
    plain = [sentence(r, ENGLISH) for _ in range(60)]
    texts = [*plain, plain[0] + "\n\nReleased under the MIT License.", "All rights reserved.", None, ""]
    docs = documents(spark, texts)
    found = {x.doc_id: [(s.line, s.licence) for s in x.licences] for x in licences.scan(docs, licences.train(docs)).collect()}
    assert found[60] == [(3, "MIT")]
    assert found[61] == [(1, "proprietary")]
    assert all(not v for k, v in found.items() if k not in (60, 61))
