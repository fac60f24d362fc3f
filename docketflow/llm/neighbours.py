"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

Equal vectors are one node of the graph. A first graph comes from slabs: nodes in order
of a random projection, cut into blocks within which every node finds its best partners.
NN-descent then improves it. Each round sends every node to its partners; those that meet
at a common partner are introduced to each other if they have not met there before, and
keep whom they find better than their worst partner. The rounds end when few partners
change. A query starts from its own node and follows the partners of the best nodes found,
until there is hardly one left to follow.

Nodes carry an additional component that makes all vectors equally long, so the largest
inner product is the nearest node and long vectors do not crowd the graph. The graph works
on vectors rounded to one byte per component; reported scores are computed from the
original ones in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docketflow.llm.staging import stage
from docketflow.session import ship_package

NEIGHBOURS = 48
# Random projections for the first graph, and nodes compared with each other in one block.
PROJECTIONS = 4
BLOCK = 2000
# Nodes introduced to each other at once; a node that more have as a partner introduces them in several groups.
MEETING = 64
# Nodes that a search keeps in view.
BEAM = 128
# The graph, and then the search, are done when at most this share of their entries is new.
SETTLED = 0.02
_LISTS = "id long, other array<long>, score array<float>"
_STATE = "id long, code binary, scale float, other array<long>, score array<float>, fresh array<boolean>"


def _run(df: DataFrame, make: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, rows: int = 1000) -> DataFrame:
    ship_package(df.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield make(batch.slice(start, rows))

    return df.mapInArrow(each, schema)


def _array(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))


def _vectors(code: pa.Array, scale: pa.Array) -> np.ndarray:
    """Rows of numbers from their rounded form."""
    width = len(code[0].as_py()) if len(code) else 1
    return np.frombuffer(b"".join(code.to_pylist()), np.int8).reshape(-1, width) * np.asarray(scale, np.float32)[:, None]


def _best(
    owner: np.ndarray, other: np.ndarray, score: np.ndarray, rows: int, keep: int, fresh: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """The `keep` best distinct partners of each owner, best first: partners, scores, first of each owner, freshness.

    A partner listed more than once is fresh only if all its entries are.
    """
    fresh = np.ones(len(owner), bool) if fresh is None else fresh
    order = np.lexsort((fresh, other, owner))
    owner, other, score, fresh = (x[order] for x in (owner, other, score, fresh))
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (other[1:] != other[:-1])
    owner, other, score, fresh = (x[new] for x in (owner, other, score, fresh))
    order = np.lexsort((other, -score, owner))
    owner, other, score, fresh = (x[order] for x in (owner, other, score, fresh))
    first = np.searchsorted(owner, np.arange(rows + 1))
    good = np.arange(len(owner)) - first[owner] < keep
    return other[good], score[good], np.searchsorted(owner[good], np.arange(rows + 1)), fresh[good]


def _merged(known: DataFrame, found: DataFrame, keep: int, name: str) -> DataFrame:
    """The state `known` with the lists `found` merged in; entries it did not have are fresh."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(3).flatten()
        other, score = lists.field(0), lists.field(1).flatten()
        owner = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(batch.column(3).offsets)))
        size = np.diff(np.asarray(other.offsets))
        owner, fresh = np.repeat(owner, size), np.repeat(~lists.field(2).to_numpy(zero_copy_only=False).astype(bool), size)
        best = _best(owner, np.asarray(other.flatten()), np.asarray(score), batch.num_rows, keep, fresh)
        columns = [_array(v, best[2], t) for v, t in ((best[0], pa.int64()), (best[1], pa.float32()), (best[3], pa.bool_()))]
        return pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names=["id", "code", "scale", "other", "score", "fresh"])

    partners = lambda old: F.struct("other", "score", F.lit(old).alias("old")).alias("partners")
    rows = known.select("id", "code", "scale", partners(True)).unionByName(found.select("id", partners(False)), allowMissingColumns=True)
    grouped = rows.groupBy("id").agg(F.first("code", True).alias("code"), F.first("scale", True).alias("scale"), F.collect_list("partners").alias("partners"))
    return stage(_run(grouped, make, _STATE), name)


def _fresh_share(state: DataFrame) -> float:
    fresh, total = state.agg(F.sum(F.size(F.filter("fresh", lambda x: x))), F.sum(F.size("fresh"))).first()
    return fresh / total if total else 0.0


def _prepared(vectors: DataFrame, key: str, vector: str) -> tuple[DataFrame, DataFrame]:
    """Usable vectors as nodes (id, vector), and the node of every key (vec_id, node). A node has its smallest key as id."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & finite & F.exists(x, lambda v: v != 0))
    usable = usable.select(F.col(key).cast("long").alias("id"), x.cast("array<double>").alias("vector"))
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (sizes[0] if sizes else 1))
    usable = usable.withColumns({"h": F.xxhash64("vector"), "g": F.xxhash64(F.lit(1), "vector")})
    nodes = stage(usable.groupBy("h", "g").agg(F.min(F.struct("id", "vector")).alias("n")).select("h", "g", "n.*"), "vectors")
    owners = usable.select(F.col("id").alias("vec_id"), "h", "g").join(nodes.select("h", "g", F.col("id").alias("node")), ["h", "g"])
    return nodes.select("id", "vector"), stage(owners.select("vec_id", "node").distinct(), "vector-nodes")


def _first_graph(nodes: DataFrame) -> DataFrame:
    """Best partners of each node within the blocks of every projection."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    count, longest = nodes.agg(F.count(F.lit(1)), F.max(length)).first()
    longest = longest or 1.0

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        v = np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1) / longest
        v = np.column_stack([v, np.sqrt(np.maximum(0, 1 - (v * v).sum(axis=1)))])
        scale = np.abs(v).max(axis=1) / 127
        code = np.rint(v / scale[:, None]).astype(np.int8)
        views = v @ np.random.default_rng(3).standard_normal((v.shape[1], PROJECTIONS))
        columns = [
            batch.column(0), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(scale, pa.float32()),
            _array(views.ravel(), np.arange(len(v) + 1) * PROJECTIONS, pa.float64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["id", "code", "scale", "views"])

    coded = stage(_run(nodes, encode, "id long, code binary, scale float, views array<double>"), "vector-codes")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= BLOCK:
                yield from compare(pa.Table.from_batches(waiting).combine_chunks())
                waiting = []
        if waiting:
            yield from compare(pa.Table.from_batches(waiting).combine_chunks())

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        view = np.asarray(table["view"])
        edges = np.flatnonzero(np.diff(view, prepend=-1))
        for low, high in zip(edges, [*edges[1:], len(view)], strict=True):
            # Blocks of one projection, of nearly equal size.
            cuts = np.linspace(low, high, -(-(high - low) // BLOCK) + 1).astype(int)
            for a, b in zip(cuts, cuts[1:], strict=False):
                part = table.slice(a, b - a)
                ids, v = np.asarray(part["id"]), _vectors(part["code"], part["scale"])
                keep = min(NEIGHBOURS, len(ids) - 1)
                if keep:
                    score = v @ v.T
                    np.fill_diagonal(score, -np.inf)
                    best = np.argpartition(-score, keep - 1, axis=1)[:, :keep]
                    first = np.arange(len(ids) + 1) * keep
                    partners = _array(ids[best].ravel(), first, pa.int64()), _array(np.take_along_axis(score, best, axis=1).ravel(), first, pa.float32())
                    yield pa.RecordBatch.from_arrays([pa.array(ids), *partners], names=["id", "other", "score"])

    slabs = coded.select("id", "code", "scale", F.posexplode("views").alias("view", "at"))
    slabs = slabs.repartitionByRange(max(1, -(-count * PROJECTIONS // (4 * BLOCK))), "view", "at", "id")
    slabs = slabs.sortWithinPartitions("view", "at", "id").drop("at")
    alone = coded.select("id", "code", "scale", F.expr("CAST(array() AS array<long>) AS other"), F.expr("CAST(array() AS array<float>) AS score"))
    return _merged(alone, slabs.mapInArrow(match, _LISTS), NEIGHBOURS, "neighbours")


def _introduced(graph: DataFrame, turn: int) -> DataFrame:
    """Better partners that nodes find among those who share a partner with them."""
    least = F.when(F.size("score") >= NEIGHBOURS, F.element_at("score", -1)).otherwise(-3.4e38).cast("float")
    guests = graph.select("id", "code", "scale", least.alias("least"), F.explode(F.arrays_zip("other", "fresh")).alias("p"))
    guests = guests.select(F.col("p.other").alias("host"), "id", "code", "scale", "least", "p.fresh")
    guests = guests.repartition("host").sortWithinPartitions("host", F.xxhash64("id", F.lit(turn)))

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        host, ids, _, _, least, fresh = (c.to_numpy(zero_copy_only=False) if i != 2 else None for i, c in enumerate(batch.columns))
        v = _vectors(batch.column(2), batch.column(3))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        edges = np.flatnonzero(np.diff(host, prepend=host[0] - 1)) if len(host) else np.zeros(0, np.int64)
        for low, high in zip(edges, [*edges[1:], len(host)], strict=True):
            for a in range(low, high, MEETING):
                b = min(high, a + MEETING)
                if b - a > 1 and fresh[a:b].any():
                    score = v[a:b] @ v[a:b].T
                    np.fill_diagonal(score, -np.inf)
                    x, y = np.nonzero((score > least[a:b, None]) & (fresh[a:b, None] | fresh[None, a:b]))
                    found.append((x + a, y + a, score[x, y]))
        x, y, score = (np.concatenate(c) for c in zip(*found, strict=True))
        owners, owner = np.unique(ids[x], return_inverse=True)
        best = _best(owner, ids[y], score, len(owners), NEIGHBOURS)
        columns = [pa.array(owners, pa.int64()), _array(best[0], best[2], pa.int64()), _array(best[1], best[2], pa.float32())]
        return pa.RecordBatch.from_arrays(columns, names=["id", "other", "score"])

    return _run(guests, make, _LISTS, rows=20_000)


def neighbour_graph(nodes: DataFrame, settled: float = SETTLED) -> DataFrame:
    """Each node's best partners: id, code, scale, other, score (best first) and fresh.

    Larger tables take more rounds, since their first blocks hold a smaller share of all pairs.
    """
    graph, turn = _first_graph(nodes), 0
    while _fresh_share(graph) > settled:
        graph, turn = _merged(graph, _introduced(graph, turn), NEIGHBOURS, "neighbours"), turn + 1
    return graph


def _search(queries: DataFrame, graph: DataFrame, beam: int = BEAM, settled: float = SETTLED) -> DataFrame:
    """Follow the graph from each query's own node: id, other and score of the best nodes seen."""
    partner = graph.select("id", F.explode("other").alias("other")).join(graph.select(F.col("id").alias("other"), "code", "scale"), "other")
    partners = partner.groupBy("id").agg(F.collect_list(F.struct("other", "code", "scale")).alias("partners"))
    partners = stage(partners.withColumnRenamed("id", "node"), "partner-vectors")

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        partners = batch.column(4).flatten()
        owner = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(batch.column(4).offsets)))
        q = _vectors(batch.column(1), batch.column(2))
        # The component that makes vectors equally long plays no part in a query.
        q[:, -1] = 0
        score = np.einsum("ij,ij->i", q[owner], _vectors(partners.field(1), partners.field(2)))
        good = score > np.asarray(batch.column(3))[owner]
        first = np.searchsorted(owner[good], np.arange(batch.num_rows + 1))
        columns = [_array(np.asarray(partners.field(0))[good], first, pa.int64()), _array(score[good], first, pa.float32())]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "other", "score"])

    start = graph.join(queries, "id", "left_semi").select("id", "code", "scale", F.array("id").alias("other"))
    state = start.withColumns({"score": F.array(F.lit(-3.4e38).cast("float")), "fresh": F.array(F.lit(True))})
    share = 1.0
    while share > settled:
        least = F.when(F.size("score") >= beam, F.element_at("score", -1)).otherwise(-3.4e38).cast("float")
        steps = state.select("id", "code", "scale", least.alias("least"), F.explode(F.arrays_zip("other", "fresh")).alias("p"))
        steps = steps.where("p.fresh").withColumn("node", F.col("p.other")).join(partners, "node")
        found = _run(steps.select("id", "code", "scale", "least", "partners"), make, _LISTS, rows=500)
        state = _merged(state, found.where("size(other) > 0"), beam, "search-beams")
        share = _fresh_share(state)
    return state.select("id", "other", "score")


def nearest(
    vectors: DataFrame, query: Column, count: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The `count` nearest other vectors found for every row that `query` selects.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id.
    Vectors that are null, zero, or hold null or non-finite components take no part,
    nor do those of another length than most. A row stored twice counts once.
    """
    chosen = vectors.where(query).select(F.col(key).cast("long").alias("vec_id")).distinct()
    nodes, owners = _prepared(vectors, key, vector)
    chosen = owners.join(chosen, "vec_id", "left_semi").withColumnRenamed("vec_id", "query_id")
    queries = stage(chosen.select(F.col("node").alias("id")).distinct(), "query-nodes")
    beam = _search(queries, neighbour_graph(nodes))
    # The rounded vectors misplace some, so twice as many are scored exactly; a node's equal vectors always count.
    pairs = beam.select("id", F.explode(F.array_union(F.slice("other", 1, 2 * count), F.array("id"))).alias("node"))
    pairs = pairs.join(nodes.select("id", F.col("vector").alias("q")), "id")
    pairs = pairs.join(nodes.select(F.col("id").alias("node"), F.col("vector").alias("v")), "node")
    product = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    # One more than wanted, since the query's own vector is among them.
    by_id = Window.partitionBy("node").orderBy("vec_id")
    members = owners.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= count + 1).drop("n")
    pairs = pairs.select("id", "node", (-product).alias("minus")).join(members, "node")
    best = pairs.groupBy("id").agg(F.slice(F.array_sort(F.collect_list(F.struct("minus", "vec_id"))), 1, count + 1).alias("best"))
    found = chosen.join(best.withColumnRenamed("id", "node"), "node")
    found = found.withColumn("best", F.expr(f"slice(filter(best, b -> b.vec_id != query_id), 1, {int(count)})"))
    ranked = found.select("query_id", F.posexplode("best").alias("place", "b"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", (-F.col("b.minus")).alias("score"))
