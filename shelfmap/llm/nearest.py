"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; then every vector is filed under one of its
leaves. A query goes through the tree best bin first: a priority queue holds the
branches seen so far, and the one whose centre has the largest inner product is opened
next. How many leaves to visit is calibrated: for some queries all leaves are searched,
and visits are widened until they would have found the wanted share of the neighbours.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmap.llm.tables import stored

SAMPLE_ROWS = 12_000
BRANCHES = 8
LEAF_SAMPLE = 100
CHUNK_ROWS = 4000
GROUP_QUERIES = 8000
AT_ONCE = 500
CALIBRATION_QUERIES = 200
RECALL = 0.96


@dataclass
class Tree:
    """``children[n]`` lists the nodes below node n; a node without any is a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def grow(self, vectors: np.ndarray, centre: np.ndarray, draw: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(centre)
        self.children.append([])
        if len(vectors) > LEAF_SAMPLE:
            centres, nearest = k_means(vectors, draw)
            if len(centres) > 1:
                self.children[node] = [self.grow(vectors[nearest == k], c, draw) for k, c in enumerate(centres)]
        return node

    def leaves(self) -> list[int]:
        return [n for n, below in enumerate(self.children) if not below]

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        node = np.zeros(len(vectors), np.int64)
        waiting = [0] if len(vectors) else []
        while waiting:
            n = waiting.pop()
            if self.children[n]:
                rows = np.flatnonzero(node == n)
                node[rows] = np.array(self.children[n])[closest(vectors[rows], np.stack([self.centres[c] for c in self.children[n]]))]
                waiting += set(node[rows].tolist())
        return node

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, best bin first."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, n = heapq.heappop(queue)
            if not self.children[n]:
                found.append(n)
            for c in self.children[n]:
                heapq.heappush(queue, (-float(self.centres[c] @ query), c))
        return found


def closest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * vectors @ centres.T, axis=1)


def k_means(vectors: np.ndarray, draw: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centres without empty ones, and the centre of each vector."""
    centres = np.unique(vectors[draw.choice(len(vectors), BRANCHES, replace=False)], axis=0)
    for _ in range(rounds):
        nearest = closest(vectors, centres)
        centres = np.stack([vectors[nearest == k].mean(0) for k in np.unique(nearest)])
    nearest = closest(vectors, centres)
    used, nearest = np.unique(nearest, return_inverse=True)
    return centres[used], nearest


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix of doubles."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def usable(table: DataFrame) -> DataFrame:
    """(vec_id, vector) without rows that are null, zero or hold null or non-finite components."""
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).dropna()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def rounding(vectors: np.ndarray) -> np.ndarray:
    """How far a product of each vector can be off by rounding, for a query whose largest component is 1."""
    return 2 * (vectors.shape[1] + 2) * np.finfo(float).eps * np.abs(vectors).sum(1)


def best(ids: np.ndarray, vectors: np.ndarray, own: int, query: np.ndarray, near: np.ndarray, off: np.ndarray, floor: float, k: int) -> list[tuple[int, float]]:
    """The ``k`` best rows at or above ``floor``: exact inner products, ties to the smaller id.

    ``near`` holds the products up to rounding, ``off`` the ``rounding`` of the vectors.
    """
    off = off * np.abs(query).max()
    rows = np.flatnonzero((near + off >= floor) & (ids != own))
    if len(rows) > k:
        least = (near - off)[rows]
        rows = rows[(near + off)[rows] >= np.partition(least, len(rows) - k)[len(rows) - k]]
    scored = [(-math.fsum(vectors[r] * query), int(ids[r])) for r in rows]
    return [(i, -s) for s, i in sorted(scored)[:k]]


class Index:
    """All usable vectors of a table, filed under the leaves of a tree."""

    def __init__(self, table: DataFrame, k: int):
        self.k = k
        vectors = usable(table)
        size = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
        self.empty = size is None
        if self.empty:
            return
        vectors = vectors.where(F.size("vector") == size["size"])
        share = max(1, int(min(1.0, SAMPLE_ROWS / size["count"]) * 2**20))
        drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(2**20)) < share).limit(2 * SAMPLE_ROWS).toArrow().sort_by("vec_id")
        self.sample_ids, self.sample = drawn["vec_id"].to_numpy(), matrix(drawn["vector"])
        tree = self.tree = Tree()
        tree.grow(self.sample, np.zeros(size["size"]), np.random.Generator(np.random.PCG64(7)))

        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch({**{c: batch[c] for c in ("vec_id", "vector")}, "leaf": tree.file(matrix(batch["vector"]))})

        self.rows = stored(vectors.mapInArrow(file, "vec_id long, vector array<double>, leaf long"), "index")
        # One number for each leaf; there are at most as many as sampled rows.
        sizes = {r["leaf"]: r["count"] for r in self.rows.groupBy("leaf").count().collect()}
        self.chunks = {leaf: -(-n // CHUNK_ROWS) for leaf, n in sizes.items()}

    def search(self, queries: DataFrame, leaves: int) -> DataFrame:
        """(query_id, vec_id, score, leaf): the best of each visited part of the index.

        The ``k`` best of the sample set a floor, below which no row is returned. Those in
        leaves that aren't visited count as found.
        """
        tree, chunks, k = self.tree, self.chunks, self.k
        ids, sample = self.sample_ids, self.sample
        sampled_leaf = tree.file(sample)
        known = queries.sparkSession.sparkContext.broadcast((ids, sample, sampled_leaf))
        schema = "leaf long, chunk long, query_id long, query array<double>, floor double, vec_id long, score double"

        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, sample, sampled_leaf = known.value
            off = rounding(sample)
            for batch in batches:
                for query_id, query in zip(batch["vec_id"].to_pylist(), matrix(batch["vector"])):
                    top = best(ids, sample, query_id, query, sample @ query, off, -math.inf, k)
                    floor = top[-1][1] if len(top) == k else -math.inf
                    seen = tree.visit(query, leaves)
                    rows = [(n, c, None, None) for n in seen for c in range(chunks.get(n, 0))]
                    place = dict(zip(ids.tolist(), sampled_leaf.tolist()))
                    rows += [(place[i], None, i, s) for i, s in top if place[i] not in seen]
                    leaf, chunk, vec_id, score = zip(*rows)
                    n = len(rows)
                    arrays = [pa.array(leaf, pa.int64()), pa.array(chunk, pa.int64()), pa.array([query_id] * n, pa.int64()), pa.array([query] * n, pa.list_(pa.float64())), pa.array([floor] * n), pa.array(vec_id, pa.int64()), pa.array(score, pa.float64())]
                    yield pa.record_batch(arrays, names=[x.split()[0] for x in schema.split(", ")])

        def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
            out: list[tuple] = []
            if rows.num_rows and asked.num_rows:
                rows = rows.sort_by("vec_id")
                ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["vector"])
                # Of equal vectors only the first can be among the best.
                _, kind = np.unique(vectors, axis=0, return_inverse=True)
                order = np.argsort(kind, kind="stable")
                place = np.arange(len(kind)) - np.searchsorted(kind[order], kind[order])
                first = np.sort(order[place <= k])
                ids, vectors = ids[first], vectors[first]
                queries, off = matrix(asked["query"]), rounding(vectors)
                for j, (query_id, floor) in enumerate(zip(asked["query_id"].to_pylist(), asked["floor"].to_pylist())):
                    if j % AT_ONCE == 0:
                        near = queries[j : j + AT_ONCE] @ vectors.T
                    out += [(query_id, i, s) for i, s in best(ids, vectors, query_id, queries[j], near[j % AT_ONCE], off, floor, k)]
            columns = list(zip(*out)) or [[], [], []]
            leaf = [rows["leaf"][0].as_py()] * len(out) if rows.num_rows else []
            return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64()), "leaf": pa.array(leaf, pa.int64())})

        # Queries may lie in a few small files; each costs a search of the tree.
        tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        asked = stored(queries.select("vec_id", "vector").repartition(tasks, "vec_id").mapInArrow(visits, schema), "visits")
        parts, visitors = self.dealt(asked.where("chunk IS NOT NULL"))
        key = ("leaf", "chunk", "group")
        found = parts.groupBy(*key).cogroup(visitors.groupBy(*key)).applyInArrow(compare, "query_id long, vec_id long, score double, leaf long")
        return found.unionByName(asked.where("vec_id IS NOT NULL").select("query_id", "vec_id", "score", "leaf"))

    def dealt(self, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows and the queries that visit them, by leaf, chunk of its rows and group of its queries.

        Both grow with the table, so each chunk meets the queries of its leaf in groups of
        about ``GROUP_QUERIES``, and its rows are repeated for each group.
        """
        # One number for each leaf, as above.
        visits = {r["leaf"]: r["count"] for r in asked.where("chunk = 0").groupBy("leaf").count().collect()}
        groups = {leaf: max(1, -(-visits.get(leaf, 0) // GROUP_QUERIES)) for leaf in self.chunks}
        chunk_count, group_count = (F.element_at(F.create_map(*[F.lit(x) for pair in n.items() for x in pair]), F.col("leaf")) for n in (self.chunks, groups))
        rows = self.rows.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), chunk_count))
        rows = rows.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), group_count.cast("long") - 1)))
        return rows, asked.withColumn("group", F.pmod(F.xxhash64("query_id"), group_count))

    def leaves_for(self, queries: DataFrame, recall: float) -> int:
        """How many leaves to visit so that ``recall`` of the true neighbours of some queries are found."""
        some = queries.orderBy(F.xxhash64("vec_id")).limit(CALIBRATION_QUERIES)
        every = len(self.tree.leaves())
        # At most ``k`` rows for each of a fixed number of queries.
        true = ranked(self.search(some, every), self.k).select("query_id", "leaf").toArrow()
        vectors = {r["vec_id"]: np.array(r["vector"]) for r in some.collect()}
        turn = {q: {n: t for t, n in enumerate(self.tree.visit(v, every), 1)} for q, v in vectors.items()}
        needed = sorted(turn[q][n] for q, n in zip(true["query_id"].to_pylist(), true["leaf"].to_pylist()))
        return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else every


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query with their rank from 1; each part returned ``k`` at most."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def nearest(table: DataFrame, k: int = 20, every: int = 20, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each query.

    Queries are the vectors whose ``vec_id`` is divisible by ``every``; all other ids are
    candidates. Nearness is the inner product in double precision, ties go to the smaller
    id. Vectors that are null, zero, or hold null or non-finite components take no part,
    nor do those without an id or with another length than most. A repeated id asks once;
    as a candidate each of its rows counts.
    """
    index = Index(table, k)
    if index.empty:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries = index.rows.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    queries = stored(queries, "queries")
    return ranked(index.search(queries, index.leaves_for(queries, recall)), k).select("query_id", "rank", "vec_id", "score")
