"""Operators across documents against plain versions: copies, repeated lines, mixing, shards, neighbours, pipeline."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from docketflow.llm import mixing, near_copies, neighbours, repeated_lines, shards

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string"


def made_up_corpus(seed: int) -> list[tuple[int, str | None]]:
    """Random texts with exact copies, edited copies and shared passages."""
    r = random.Random(seed)
    passage = "\n".join(" ".join(r.choices(WORDS, k=20)) for _ in range(4))
    base = " ".join(r.choices(WORDS, k=120))
    texts: list[str | None] = [None, "", " \n", "one two", "One Two", "a b c d e"]
    for _ in range(60):
        own = [" ".join(r.choices(WORDS, k=r.randrange(1, 60))) for _ in range(r.randrange(1, 6))]
        texts.append("\n".join(own))
        texts.append("\n".join([own[0], passage, *own[1:]]) if r.random() < 0.5 else "\n".join(own).upper())
        words = base.split()
        for _ in range(r.randrange(0, 6)):
            words[r.randrange(len(words))] = r.choice(WORDS)
        texts.append(" ".join(words))
    r.shuffle(texts)
    return list(enumerate(texts))


def plain_classes(rows):
    sets, root = {}, {}
    for i, t in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
        root[i] = i

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_near_copies_equal_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up_corpus(seed)
        df = spark.createDataFrame(rows, DOCS).withColumn("rep", F.lit(1))
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(df).collect()}
        assert got == plain_classes(rows)
    assert near_copies.near_copies(spark.createDataFrame([], DOCS)).count() == 0


def plain_line_dedup(rows, least):
    seen, out = set(), {}
    for i, text in rows:
        lines = (text or "").split("\n")
        n = [len(re.findall(r"[^\x20\x09-\x0D]+", x)) for x in lines]
        full = [p for p in range(len(lines)) if n[p]]
        windows = []
        for at in range(len(full)):
            for step in (1, -1):
                total, end = 0, at
                while 0 <= end < len(full):
                    total += n[full[end]]
                    if total >= least:
                        low, high = sorted((at, end))
                        windows.append((full[low], full[high], tuple(lines[p] for p in full[low : high + 1])))
                        break
                    end += step
        removed = set()
        for start, end, content in sorted(set(windows)):
            if content in seen:
                removed |= set(range(start, end + 1))
            seen.add(content)
        out[i] = ("\n".join(x for p, x in enumerate(lines) if p not in removed) if removed else text, len(removed))
    return out


def test_repeated_lines_equal_a_plain_scan(spark):
    rows = [*made_up_corpus(3), (1000, "same line here\n" * 40)]
    df = spark.createDataFrame(rows, DOCS).withColumn("removed_lines", F.lit("clash"))
    for least in (50, 20):
        got = repeated_lines.remove_repeated_lines(df, least)
        assert {r.doc_id: (r.text, r.removed_lines) for r in got.collect()} == plain_line_dedup(rows, least)
    assert repeated_lines.remove_repeated_lines(df.limit(0)).count() == 0


def test_only_fingerprints_at_several_positions_are_followed(spark):
    r = random.Random(9)
    own = [(i, "\n".join(" ".join(r.choices(WORDS, k=20)) for _ in range(9))) for i in range(20)]
    shared = "\n".join(" ".join(r.choices(WORDS, k=30)) for _ in range(2))
    rows = [*own, (50, shared), (51, shared)]
    windows = repeated_lines._windows(repeated_lines._lines(spark.createDataFrame(rows, DOCS), "doc_id", "text"), 50)
    around = repeated_lines._around_recurring_positions(windows)
    assert {x.doc for x in around.collect()} == {50, 51} and windows.count() > 100


def test_a_row_stored_twice_counts_as_one_document(spark):
    passage = "\n".join(" ".join(f"{p}{i}" for i in range(30)) for p in "ab")
    rows = [(1, passage), (1, passage), (2, "own line\n" + passage), (3, "c " * 30), (3, "c " * 30), (4, "c " * 30)]
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.text, r.removed_lines) for r in got) == [
        (1, passage, 0), (1, passage, 0), (2, "own line", 2), (3, "c " * 30, 0), (3, "c " * 30, 0), (4, "c " * 30, 0)
    ]


def test_targets_are_capped_and_shared_again():
    assert mixing.source_targets({"a": 10, "b": 100, None: 10}) == {"a": 30.0, "b": 60.0, None: 30.0}
    assert mixing.source_targets({}) == {}
    assert mixing.source_targets({"a": 0}) == {"a": 0.0}


def test_mix_reaches_its_targets_and_repeats(spark):
    r = random.Random(7)
    rows = [(i, " ".join(["w"] * r.randrange(1, 80)), r.choice(["a", "a", "a", "b", "c", None])) for i in range(2000)]
    rows.append((5000, None, "b"))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(df, shards=8).collect()
    taken: dict = {}
    for x in plan:
        assert x.size == len((dict((i, t) for i, t, _ in rows)[x.doc_id] or "").split())
        assert 0 <= x.copies <= 3 and len(x.shards) == x.copies
        taken[x.source] = taken.get(x.source, 0) + x.copies * x.size
    targets = {x.source: x.target for x in plan}
    assert all(abs(taken[s] - t) <= 80 for s, t in targets.items())
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mix_plan(df.repartition(5), shards=8).collect()))
    mixed = mixing.mix(df, shards=8)
    assert mixed.columns == df.columns
    assert mixed.count() == sum(x.copies for x in plan)
    assert mixing.mix(df.limit(0)).count() == 0


def test_a_large_shard_covers_several_partitions_in_order(spark, monkeypatch):
    rows = [(i, "w " * 50, "a") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shard = {x.doc_id: x.shards[0] for x in mixing.mix_plan(df, shards=2).collect()}
    monkeypatch.setattr(mixing, "PARTITION_WORDS", 1000)
    placed = mixing.mix(df, shards=2).select("doc_id", F.spark_partition_id().alias("p")).collect()
    assert len({x.p for x in placed}) == 20
    assert [shard[x.doc_id] for x in placed] == sorted(shard.values())
    assert [x.doc_id for x in placed] != sorted(x.doc_id for x in placed)


def test_shards_fit_and_split_only_where_needed(spark):
    rows = [(i, "x" * (i % 90)) for i in range(3000)] + [(9000, "y" * 5000), (9001, None)]
    found = shards.assign_shards(spark.createDataFrame(rows, DOCS), limit=2000).collect()
    assert len(found) == len(rows)
    size: dict = {}
    for x in found:
        size[x.shard] = size.get(x.shard, 0) + x.n_bytes
    assert all(n <= 2000 or sum(x.n_bytes > 0 for x in found if x.shard == s) == 1 for s, n in size.items())
    assert all(size[x.shard] == x.shard_bytes for x in found)
    for s in size:
        assert not any(o != s and o.startswith(s) for o in size)
        assert sum(n for o, n in size.items() if o.startswith(s[:-1])) > 2000


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    r = np.random.default_rng(8)
    vectors = r.standard_normal((1500, 24))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    exact = np.array([v.astype(np.float32).astype(float) for v in vectors])
    got: dict = {}
    for x in neighbours.nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.vec_id, x.score))
        assert abs(x.score - exact[x.query_id] @ exact[x.vec_id]) < 1e-9
    assert sorted(got) == list(range(0, 1500, 20))
    hits = 0
    for q, found in got.items():
        assert len(found) == 20 and q not in dict(found)
        score = exact @ exact[q]
        score[q] = -np.inf
        least = np.sort(score)[-20]
        hits += sum(s >= least - 1e-9 for _, s in found)
    assert hits >= 0.9 * 20 * len(got)
    few = neighbours.nearest(df.where("vec_id < 3"), F.col("vec_id") == 0).orderBy("rank").collect()
    assert sorted(x.vec_id for x in few) == [1, 2]
    assert neighbours.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_graph_is_improved_until_it_settles(spark, monkeypatch):
    # Blocks far too small for the table stand for a table far too large for them.
    monkeypatch.setattr(neighbours, "BLOCK", 60)
    monkeypatch.setattr(neighbours, "PROJECTIONS", 2)
    vectors = np.random.default_rng(5).standard_normal((6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    nodes, _ = neighbours._prepared(df, "vec_id", "embedding")
    graph = neighbours.neighbour_graph(nodes)
    after = neighbours._merged(graph, neighbours._introduced(graph, 99), neighbours.NEIGHBOURS, "neighbours")
    assert neighbours._fresh_share(after) <= neighbours.SETTLED


def test_many_equal_vectors_are_all_candidates(spark):
    rows = [(i, [1.0, 0.0] if i % 3 else [0.5, float(i)]) for i in range(300)]
    df = spark.createDataFrame([*rows, rows[1]], "vec_id long, embedding array<float>")
    got = {}
    for x in neighbours.nearest(df, F.col("vec_id").isin(1, 200, 3), 5).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.vec_id, x.score))
    longest = [(i, 0.25 + 3.0 * i) for i in range(297, 282, -3)]
    assert got[3] == longest
    assert got[1] == [(2, 1.0), (4, 1.0), (5, 1.0), (7, 1.0), (8, 1.0)] and got[200][0] == (1, 1.0)


def test_pipeline_drops_copies_from_eighty_percent_on(spark):
    import corpus_pipeline

    words = [f"w{i}" for i in range(104)]
    # 100 shingles, of which the second text shares 90 of 110 in all: 82 %.
    rows = [(1, " ".join(words)), (2, " ".join([*words[:94], *(f"x{i}" for i in range(10))])), (3, "something else")]
    kept = dict(corpus_pipeline.STAGES)["near-copy dedup"](spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert [near_copies.bands_for(p) for p in (100, 85, 80)] == [1, 20, 29]


def test_pipeline_keeps_one_of_each_copy(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    cut = stages["line dedup"](spark, docs, sf001)
    assert cut.columns == docs.columns
    single = stages["near-copy dedup"](spark, docs, sf001)
    assert single.select("text").distinct().count() == single.count()
