"""Chat formatting, token alignment and source comparison against plain versions, on made-up rows."""

from __future__ import annotations

import os
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from docketflow.llm import chat_format, shards, source_divergence, token_alignment

LOG = "conversation LONG, message LONG, sequence LONG, kind STRING, role STRING, text STRING, extra INT"


def test_log_is_folded_and_read_back(spark):
    marks = ["</s>", "[ROLE]", "[/ROLE]", "<\\s>", "[\\\\/ROLE]", "[INST]", "<<s>", "\\", "plain\n", "é🙂"]
    r = random.Random(1)
    rows, wanted = [], {}
    for c in range(20):
        for m in range(r.randrange(1, 6)):
            role = r.choice(["user", "assistant", "system", "[/ROLE]", None])
            text, events = "", [("start", role, None)]
            for _ in range(r.randrange(0, 7)):
                kind, part = r.choice(["delta", "delta", "edit", "regenerate", "seen"]), r.choice(marks) + r.choice(marks)
                events.append((kind, role, part))
                text = text + part if kind == "delta" else text if kind == "seen" else part
            wanted[c, m] = role or "", text
            rows += [(c, m, i, kind, who, part, 1) for i, (kind, who, part) in enumerate(events)]
    rows += rows[::3]  # delivered twice
    r.shuffle(rows)
    formatted = chat_format.format_chats(spark.createDataFrame(rows, LOG))
    back = {(x.conversation, x.message): x for x in chat_format.read_back(formatted).collect()}
    assert {k: (x.role, x.text) for k, x in back.items()} == wanted
    assert all(x.learned == (x.text if x.role == "assistant" else "") for x in back.values())
    assert all(x.formatted.count(mark) == 1 for x in back.values() for mark in ("[ROLE]", "[/ROLE]", "</s>"))
    sums = {x.conversation: x for x in chat_format.checksums(formatted).collect()}
    assert {c: x.n_turns for c, x in sums.items()} == Counter(c for c, _ in wanted)
    assert sum(x.formatted_chars for x in sums.values()) == sum(len(x.formatted) for x in back.values())
    assert chat_format.checksums(chat_format.format_chats(spark.createDataFrame([], LOG))).count() == 0


def plain_alignment(texts, aligner):
    """n_a, n_b, groups and links of each text, by the tokenizers' own encoding of the whole text."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    for t in texts:
        a, b = first.encode(f" {t}", add_special_tokens=False).ids, second.encode(t or "")
        size_a, size_b = [len(aligner.first_names[i]) for i in a], [len(aligner.second_names[i]) for i in b]
        if not t or b"".join(aligner.second_names[i] for i in b) != f" {t}".encode():
            yield 0, 0, "", []
            continue
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        groups, low = [], 0
        for end in sorted({*end_a.tolist()} & {*end_b.tolist()}):
            sides = [[str(i) for i, e in zip(ids, ends, strict=True) if low < e <= end] for ids, ends in ((a, end_a), (b, end_b))]
            groups.append("|".join(map(",".join, sides)))
            low = end
        links = [(x, y) for x, e, n in zip(a, end_a, size_a, strict=True) for y, f, m in zip(b, end_b, size_b, strict=True) if max(e - n, f - m) < min(e, f)]
        yield len(a), len(b), ";".join(groups), links


def test_alignment_equals_whole_texts(spark):
    r = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "a", "the", " the", "é", "日本", "▁", "<s>", "<0x41>", "<|endoftext|>", "123", "don't", " ", "ing", "😀", "\0", "\x85"]
    texts = ["".join(r.choices(parts, k=r.randrange(0, 14))) for _ in range(400)] + [None, "word " * 5000, "x" * 3000]
    aligner = token_alignment.load_aligner()
    wanted = list(plain_alignment(texts, aligner))
    counts = Counter(link for *_, links in wanted for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id LONG, text STRING, groups STRING")
    # A small table of counts makes several passes necessary.
    for limit in (token_alignment.TABLE_PAIRS, len(counts) // 2 + 1):
        for x in token_alignment.align_tokens(docs, aligner, table_pairs=limit).collect():
            n_a, n_b, groups, links = wanted[x.doc_id]
            assert (x.n_a, x.n_b, x.groups, x.n_links) == (n_a, n_b, groups, len(links))
            assert x.n_groups == (groups.count(";") + 1 if groups else 0)
            assert (x.count_sum, x.n_best) == (sum(counts[k] for k in links), sum(counts[k] == most[k[1]] for k in links))
    assert token_alignment.align_tokens(docs.limit(0), aligner).count() == 0


def plain_comparison(rows, top):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        group = lang or "", source or ""
        groups.add(group)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[group].update(terms)
        documents[group[0]].update(set(terms))
    kept = {lang: [t for t, n in documents[lang].items() if n >= 3] for lang, _ in groups}

    def shares(n, lang):
        whole = sum(n[t] for t in kept[lang]) + len(kept[lang])
        return {t: 1 + 10**9 * (n[t] + 1) // whole for t in kept[lang]}

    p = {g: shares(counts[g], g[0]) for g in groups}
    q = {lang: shares(sum((counts[g] for g in groups if g[0] == lang), Counter()), lang) for lang in kept}
    far = lambda a, b: (a - b) ** 2 // b
    for g in groups:
        pairs = [(sum(far(p[g][t], p[h][t]) for t in kept[g[0]]), h[1]) for h in groups if h[0] == g[0] and h != g]
        terms = [(far(p[g][t], q[g[0]][t]), t) for t in kept[g[0]] if counts[g][t] and p[g][t] > q[g[0]][t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            for i, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]):
                yield *g, part, item, value, i + 1


def test_sources_equal_plain_counts(spark, monkeypatch):
    r = random.Random(3)
    words = [f"W{a}{b}" for a in "abcdéß漢" for b in "xyzäÄ"]
    rows = [(" ".join(r.choices(words[: r.randrange(3, 35)], k=r.randrange(0, 60))), r.choice(["en", "de", None]), r.choice("abcd") * 2) for _ in range(90)]
    rows += [(None, "fr", "a"), ("once", "fr", None), ("", None, None), ("same same", "en", "aa")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text STRING, lang STRING, source STRING, slot STRING")
    wanted = sorted(plain_comparison(rows, 5))
    assert sorted(map(tuple, source_divergence.compare_sources(docs, top_terms=5).collect())) == wanted
    # Small limits split the vocabulary over shards, blocks and passes, and pass counts on early.
    for name, value in (("SHARD_TERMS", 9), ("BLOCK_CELLS", 12), ("HELD_SLOTS", 20)):
        monkeypatch.setattr(source_divergence, name, value)
    assert sorted(map(tuple, source_divergence.compare_sources(docs, top_terms=5, pass_terms=20).collect())) == wanted
    assert source_divergence.compare_sources(docs.limit(0)).count() == 0


def test_perfect_hash_gives_every_word_its_own_slot():
    words = [f"word{i}" for i in range(5000)]
    made = source_divergence.PerfectHash(words)
    import pyarrow as pa

    assert sorted(made.slots(pa.array(words))) == list(range(5000))
    assert set(made.slots(pa.array(["other", "", *(f"more{i}" for i in range(2000))]))) == {-1}


def test_source_targets_do_not_follow_the_hash_seed():
    code = "from docketflow.llm.mixing import source_targets as t; print(list(t({f's{i}': i * i for i in range(40)}.copy())))"
    run = lambda seed: subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONHASHSEED": seed}, capture_output=True, text=True, check=True).stdout
    assert run("1") == run("2")


def test_shards_hold_each_row_once(spark, scratch):
    docs = spark.createDataFrame([(1, "a" * 50), (1, "b" * 60), (2, "c" * 40), (3, None)], "doc_id LONG, text STRING")
    shards.write_shards(docs, f"{scratch}/shards", limit=70)
    back = spark.read.option("basePath", f"{scratch}/shards").parquet(f"{scratch}/shards")
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(map(str, docs.collect()))
    assert back.where(F.col("text").isNotNull()).select("shard").distinct().count() > 1
