"""Nearest vectors by largest inner product, with a forest of hash prefixes.

Every tree gives a vector a long string of sign bits and keeps the vectors sorted by
it, so those that share a prefix lie side by side.  A query descends to the vectors
that share its longest prefixes and then ascends in all trees at once, a bit at a
time, until they hold enough candidates together; dense regions are left early and
sparse ones late.  How many candidates are enough is found by comparing a
bounded sample of queries with an exact search.

Vectors of different lengths are first laid on one sphere by an extra component,
which makes the largest inner product the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.llm.tables import stored

TREES = 10
#: Length of a hash string, and of its beginning that places it in the sorted order.
BITS, CELL_BITS = 48, 16
NEAREST = 20
#: Vectors of one tree that a task compares queries with, about.
SHARD = 20_000
#: Queries and vectors of the sample that centres the trees and sets the candidates.
SAMPLE_QUERIES, SAMPLE_VECTORS = 100, 2000
#: Share of the sample's true neighbours that the candidates must include.
RECALL = 0.96


def usable(embeddings: DataFrame) -> DataFrame:
    """Distinct ``vec_id`` and ``vec`` (doubles) that take part in the search.

    Vectors that are null, zero or have null or non-finite components do not, nor
    do those whose length is not the commonest one, or rows without an id.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vec")
    ).where(F.col("vec_id").isNotNull() & F.forall("vec", finite) & F.exists("vec", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    length = lengths[0]["n"] if lengths else 0
    return rows.where(F.size("vec") == length).withColumn("vec", F.transform("vec", lambda x: x + 0.0)).distinct()


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Forest:
    """Planes of every tree and the sorted order of its hash strings, as counts per cell."""

    planes: np.ndarray
    centre: np.ndarray
    radius: float
    starts: np.ndarray
    candidates: int = 0

    def _codes(self, lifted: np.ndarray) -> np.ndarray:
        signs = (lifted - self.centre) @ self.planes > 0
        bits = signs.reshape(len(lifted), TREES, BITS).astype("i8")
        return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype="i8"))

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings, one column per tree."""
        rest = np.maximum(self.radius**2 - (vectors**2).sum(axis=1, keepdims=True), 0)
        return self._codes(np.hstack([vectors, np.sqrt(rest)]))

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Hash strings of the point on the sphere that lies in the query's direction."""
        onto = queries * (self.radius / np.linalg.norm(queries, axis=1, keepdims=True))
        return self._codes(np.hstack([onto, np.zeros((len(queries), 1))]))

    def ranges(self, codes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 cell of the vectors that share ``level`` bits with each code."""
        width = CELL_BITS - level
        first = (codes >> (BITS - level)) << width if level else np.zeros_like(codes)
        return first, first + (1 << width)

    def ascend(self, codes: np.ndarray, candidates: int) -> np.ndarray:
        """Most bits each query may ask for and still find ``candidates`` in all trees."""
        levels = np.zeros(len(codes), dtype="i8")
        trees = np.arange(TREES)
        for level in range(1, CELL_BITS + 1):
            first, end = self.ranges(codes, level)
            found = (self.starts[trees, end] - self.starts[trees, first]).sum(axis=1)
            levels[found >= candidates] = level
        return levels

    def shards(self, tree: int, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last shard that hold a tree's cells ``first`` to ``end - 1``."""
        return self.starts[tree, first] // SHARD, np.maximum(self.starts[tree, end] - 1, 0) // SHARD


def _lifted_sample(vectors: DataFrame) -> tuple[np.ndarray, float]:
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x))
    radius = vectors.agg(F.max(norm)).first()[0] or 1.0
    rows = vectors.select("vec").orderBy(F.xxhash64("vec")).limit(SAMPLE_VECTORS).collect()
    sample = np.array([r["vec"] for r in rows])
    rest = np.sqrt(np.maximum(radius**2 - (sample**2).sum(axis=1, keepdims=True), 0))
    return np.hstack([sample, rest]), radius


def grow(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, seed: int = 7) -> Forest:
    """Fit a forest to distinct ``vectors`` and set how many candidates queries need."""
    sample, radius = _lifted_sample(vectors)
    planes = np.random.default_rng(seed).normal(size=(sample.shape[1], TREES * BITS))
    forest = Forest(planes, sample.mean(axis=0), radius, np.zeros((TREES, (1 << CELL_BITS) + 1), "i8"))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes = forest.of_vectors(_matrix(batch["vec"])) >> (BITS - CELL_BITS)
                numbers, counts = np.unique(codes + (np.arange(TREES) << CELL_BITS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(counts)], names=["cell", "n"])

    counted = vectors.select("vec").mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    counts = np.zeros(TREES << CELL_BITS, "i8")
    for cell, n in counted.collect():
        counts[cell] = n
    forest.starts[:, 1:] = counts.reshape(TREES, -1).cumsum(axis=1)
    forest.candidates = _enough_candidates(forest, vectors, queries, nearest)
    return forest


def _enough_candidates(forest: Forest, vectors: DataFrame, queries: DataFrame, nearest: int) -> int:
    """Fewest candidates, in powers of the square root of 2, that reach ``RECALL`` on the sample."""
    rows = queries.select("vec").distinct().orderBy(F.xxhash64("vec")).limit(SAMPLE_QUERIES).collect()
    asked = np.array([r["vec"] for r in rows])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = asked @ _matrix(batch["vec"]).T
                top = np.argsort(-scores, axis=1)[:, :nearest]
                at = pa.array(top.ravel())
                query = pa.array(np.repeat(np.arange(len(asked)), top.shape[1]))
                score = pa.array(np.take_along_axis(scores, top, axis=1).ravel())
                yield pa.RecordBatch.from_arrays([query, score, batch["vec"].take(at)], names=["query", "score", "vec"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    truth = (
        vectors.select("vec")
        .mapInArrow(best, "query long, score double, vec array<double>")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= nearest)
        .collect()
    )
    of = np.array([r["query"] for r in truth])
    mine = forest.of_queries(asked)
    apart = mine[of] ^ forest.of_vectors(np.array([r["vec"] for r in truth]))
    shared = np.where(apart > 0, BITS - 1 - np.floor(np.log2(np.maximum(apart, 1))), BITS).max(axis=1)
    # One tree in TREES then surely holds the neighbours asked for and the query itself.
    candidates, every = TREES * (nearest + 1), int(forest.starts[:, -1].sum())
    while candidates < every:
        if (shared >= forest.ascend(mine, candidates)[of]).mean() >= RECALL:
            break
        candidates = int(candidates * 2**0.5)
    return candidates


def _deal_vectors(forest: Forest, points: DataFrame) -> DataFrame:
    """Every vector once per tree, with its shard there."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            codes = forest.of_vectors(_matrix(batch["vec"]))
            spread = pc.list_element(batch["ids"], 0).to_numpy().astype("u8") * np.uint64(0x9E3779B97F4A7C15)
            for tree in range(TREES):
                cell = codes[:, tree] >> (BITS - CELL_BITS)
                low, high = forest.shards(tree, cell, cell + 1)
                shard = low + (spread >> np.uint64(33)).astype("i8") % (high - low + 1)
                yield _dealt(tree, shard, False, codes[:, tree], codes[:, tree], batch["vec"], batch["ids"])

    return points.select("vec", "ids").mapInArrow(deal, DEALT)


def _deal_queries(forest: Forest, queries: DataFrame) -> DataFrame:
    """Every query once per tree and shard that holds candidates of it."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            codes = forest.of_queries(_matrix(batch["vec"]))
            levels = forest.ascend(codes, forest.candidates)
            first, end = np.zeros_like(codes), np.zeros_like(codes)
            for level in np.unique(levels):
                own = levels == level
                first[own], end[own] = forest.ranges(codes[own], int(level))
            for tree in range(TREES):
                held = np.flatnonzero(forest.starts[tree, end[:, tree]] > forest.starts[tree, first[:, tree]])
                low, high = forest.shards(tree, first[held, tree], end[held, tree])
                times = high - low + 1
                at = np.repeat(held, times)
                shard = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times) + np.repeat(low, times)
                for start in range(0, len(at), 5000):
                    part = at[start : start + 5000]
                    rows = batch.take(pa.array(part))
                    edges = [x[part, tree] << (BITS - CELL_BITS) for x in (first, end)]
                    yield _dealt(tree, shard[start : start + 5000], True, *edges, rows["vec"], rows["ids"])

    return queries.select("vec", F.array("query").alias("ids")).mapInArrow(deal, DEALT)


DEALT = "shard long, asks boolean, low long, high long, vec array<double>, ids array<long>"


def _dealt(tree: int, shard: np.ndarray, asks: bool, low, high, vec: pa.Array, ids: pa.Array) -> pa.RecordBatch:
    numbers = [pa.array(shard * TREES + tree), pa.array(np.full(len(shard), asks)), pa.array(low), pa.array(high)]
    return pa.RecordBatch.from_arrays([*numbers, vec, ids], names=["shard", "asks", "low", "high", "vec", "ids"])


def _compare(nearest: int):
    """Answer the queries of each shard, which follow its vectors, sorted by hash string."""

    def answers(held: pa.Table, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codes, vectors = held["low"].to_numpy(), _matrix(held["vec"].combine_chunks())
        ids = held["ids"].combine_chunks()
        edges = np.stack([asked["low"].to_numpy(), asked["high"].to_numpy()])
        queries, names = _matrix(asked["vec"]), np.array(asked["ids"].flatten())
        kinds, kind = np.unique(edges, axis=1, return_inverse=True)
        for k, (low, high) in enumerate(kinds.T):
            a, b = np.searchsorted(codes, [low, high])
            own = np.flatnonzero(kind.ravel() == k)
            n = min(nearest + 1, b - a)
            block = max(1, 4_000_000 // max(1, b - a))
            for start in range(0, len(own) if n else 0, block):
                part = own[start : start + block]
                scores = queries[part] @ vectors[a:b].T
                top = a + np.argpartition(-scores, n - 1, axis=1)[:, :n].ravel()
                query = np.repeat(part, n)
                exact = (queries[query] * vectors[top]).sum(axis=1)
                columns = [pa.array(names[query]), ids.take(pa.array(top)), pa.array(exact)]
                yield pa.RecordBatch.from_arrays(columns, names=["query", "ids", "score"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, vectors = None, [], None
        for batch in batches:
            numbers, asks = batch["shard"].to_numpy(), np.array(batch["asks"])
            change = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype("i1")) != 0)) + 1
            for a, b in zip([0, *change], [*change, len(batch)]):
                if a == b:
                    continue
                if numbers[a] != shard:
                    shard, held, vectors = numbers[a], [], None
                if not asks[a]:
                    held.append(batch.slice(a, b - a))
                elif held:
                    vectors = vectors or pa.Table.from_batches(held).combine_chunks()
                    yield from answers(vectors, batch.slice(a, b - a))

    return compare


def nearest_vectors(embeddings: DataFrame, is_query, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` rows with the largest inner product for every query row.

    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties to the smaller id; a row is no neighbour of its own
    id.  With fewer candidates than ``nearest`` all are returned.  Equal vectors are
    compared once; only the smallest ``nearest + 1`` ids of each can ever be returned.
    """
    vectors = stored(usable(embeddings), "vectors")
    queries = vectors.where(is_query)
    among = Window.partitionBy("vec").orderBy("vec_id")
    points = stored(
        vectors.withColumn("place", F.row_number().over(among))
        .where(F.col("place") <= nearest + 1)
        .groupBy("vec")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "points",
    )
    asked = stored(queries.groupBy("vec").agg(F.min("vec_id").alias("query")), "queries")
    schema = "query_id long, rank int, vec_id long, score double"
    if asked.isEmpty():
        return embeddings.sparkSession.createDataFrame([], schema)
    forest = grow(points, asked, nearest)
    dealt = _deal_vectors(forest, points).union(_deal_queries(forest, asked))
    shards = int(forest.starts[:, -1].sum() // SHARD) + TREES
    found = (
        dealt.repartition(min(shards, 20_000), "shard")
        .sortWithinPartitions("shard", "asks", "low")
        .mapInArrow(_compare(nearest), "query long, ids array<long>, score double")
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .groupBy("query", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = (
        found.withColumn("place", F.row_number().over(by_score))
        .where(F.col("place") <= nearest + 1)
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    )
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("vec_id")), 1, nearest)
    return (
        queries.join(asked, "vec")
        .select("vec_id", "query")
        .join(best, "query")
        .select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("rank", "found"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score")
    )
