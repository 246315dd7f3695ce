"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is filed under one leaf.  A query walks the tree best bin
first: a priority queue always opens the branch whose centre is nearest, so leaves come in order of promise.  How many
leaves a query visits is calibrated: for some queries the true neighbours are found by brute force, and visits widen
until enough of these neighbours lie in visited leaves.

Nearness is the largest inner product.  With one more coordinate that brings all vectors to the same length, it is the
same as the least distance, which is what the tree needs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraglens.llm.common import bounded_sample, store, table

NEIGHBOURS = 20
#: Most vectors that the tree is fitted on, and queries that its visits are calibrated on.
SAMPLE = 20_000
CALIBRATION = 200
BRANCHES = 8
#: Vectors in a leaf, as long as the sample is large enough to tell that many leaves apart.
LEAF = 1_000
#: Share of true neighbours that the visited leaves must hold for the calibration queries.
RECALL = 0.98
#: Most vectors and most queries that one task compares at a time.
BLOCK = 4_096


class Tree(NamedTuple):
    centres: np.ndarray  # one row per node, the root first
    children: list[list[int]]  # of each node; none: a leaf
    leaf: np.ndarray  # number of the leaf, -1 for inner nodes
    longest: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0.0, self.longest**2 - (vectors**2).sum(1)))
        return np.column_stack([vectors, rest])

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        points, out = self.lift(vectors), np.empty(len(vectors), np.int32)
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
                continue
            nearest = _nearest(points[rows], self.centres[self.children[node]])
            todo += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return out

    def walk(self, query: np.ndarray, visits: int, held: dict[int, int], least: int) -> list[int]:
        """The first ``visits`` filled leaves, best bin first, and more until they hold ``least`` vectors; ``held`` counts each leaf's."""
        point, found, total = np.append(query, 0.0), [], 0
        queue = [(0.0, 0)]
        while queue and (len(found) < visits or total < least):
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                if held.get(int(self.leaf[node])):
                    found.append(int(self.leaf[node]))
                    total += held[found[-1]]
                continue
            children = self.children[node]
            for entry in zip(((self.centres[children] - point) ** 2).sum(1).tolist(), children):
                heapq.heappush(queue, entry)
        return found


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def grow(sample: np.ndarray, longest: float, leaves: int) -> Tree:
    """Splits the sample by k-means, and each part again, down to a share of 1 / ``leaves`` of it."""
    tree = Tree([], [], [], longest)
    points, random = tree.lift(sample), np.random.RandomState(7)
    centres, children, least = [points.mean(0)], [[]], max(2 * BRANCHES, len(points) / leaves)
    todo = [(0, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if len(rows) <= least or leaves < 2:
            continue
        own = points[rows]
        middle = own[random.choice(len(own), BRANCHES, replace=False)]
        for _ in range(12):
            part = _nearest(own, middle)
            middle = np.array([own[part == i].mean(0) if (part == i).any() else middle[i] for i in range(BRANCHES)])
        part = _nearest(own, middle)
        filled = [i for i in range(BRANCHES) if (part == i).any()]
        if len(filled) < 2:
            continue
        for i in filled:
            children[node].append(len(centres))
            todo.append((len(centres), rows[part == i]))
            centres.append(middle[i])
            children.append([])
    inner = np.array([bool(c) for c in children])
    return Tree(np.array(centres), children, np.where(inner, -1, np.cumsum(~inner) - 1), longest)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's k best vectors, ties to the smaller id, scores summed in the same order whatever else is compared alongside."""
    rough = queries @ vectors.T
    # far above what the order of summation can change, so no vector that may tie with the k-th best is lost
    margin = 1e-12 * np.abs(queries) @ np.abs(vectors).max(0) if len(vectors) else np.zeros(len(queries))
    for i, row in enumerate(rough):
        at = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k] - margin[i]) if len(row) > k else np.arange(len(row))
        score = (vectors[at] * queries[i]).sum(1)
        order = np.lexsort((ids[at], -score))[:k]
        yield i, ids[at][order], score[order]


def search(vectors: DataFrame, is_query, k: int = NEIGHBOURS) -> DataFrame:
    """One row per neighbour found: query_id, rank (from 1), vec_id and score, the inner product in double precision.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on them.  A query's own row is no candidate;
    ties go to the smaller vec_id; with fewer than k candidates all are returned.  Vectors that are NULL, zero, or
    hold a NULL or non-finite component take no part, nor do those of another length than most.  Of rows with the same
    vec_id the one with the least vector counts.  Equal vectors are
    compared once, so very many copies of one cost no more than one.  Without vectors the result is empty.
    """
    spark = vectors.sparkSession
    kept = store(spark)
    fine = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    usual = fine.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fine = kept.materialize(fine.where(F.size("v") == usual.n).groupBy("vec_id").agg(F.min("v").alias("v")), "vectors")
    # of equal vectors only the k + 1 smallest ids can be among a query's k nearest
    copies = Window.partitionBy("v").orderBy("vec_id")
    nodes = kept.materialize(
        fine.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("node", F.col("ids")[0]), "nodes")
    total, longest = nodes.agg(F.count("*"), F.sqrt(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()
    sample = np.array([r.v for r in bounded_sample(nodes.select("node", "v"), "node", SAMPLE).collect()])
    tree = grow(sample, longest, max(1, min(total // LEAF, len(sample) // (2 * BRANCHES))))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch({"node": batch["node"], "v": batch["v"], "leaf": tree.file(_matrix(batch["v"]))})

    filed = kept.materialize(nodes.select("node", "v").mapInArrow(file, "node long, v array<double>, leaf int"), "filed")
    asked = kept.materialize(
        fine.where(is_query).join(nodes.select("v", "node"), "v").select(F.col("vec_id").alias("query_id"), "node"), "asked")
    queries = filed.join(asked.select("node").distinct(), "node", "left_semi").select(F.col("node").alias("query"), "v")
    held = {r.leaf: r["count"] for r in filed.groupBy("leaf").count().collect()}
    visits = _calibrate(filed, queries, tree, held, k)
    sizes = {leaf: -(-n // BLOCK) for leaf, n in held.items()}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            leaves = [tree.walk(q, visits, held, k + 1) for q in _matrix(batch["v"])]
            yield pa.record_batch({"query": batch["query"], "v": batch["v"], "leaf": pa.array(leaves, pa.list_(pa.int32()))})

    visited = kept.materialize(
        queries.mapInArrow(walk, "query long, v array<double>, leaf array<int>")
        .withColumn("leaf", F.explode("leaf")), "visited")
    askers = {r.leaf: -(-r["count"] // BLOCK) for r in visited.groupBy("leaf").count().collect()}
    parts = spark.createDataFrame([(x, n, askers.get(x, 0)) for x, n in sizes.items()], "leaf int, blocks int, rows int")
    parts = F.broadcast(parts)  # one row per leaf, of which there are at most SAMPLE / (2 * BRANCHES)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = (filed.join(parts.where("rows > 0"), "leaf").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
            .withColumn("row", every("rows")).select("leaf", "block", "row", "node", "v"))
    right = (visited.join(parts, "leaf").withColumn("row", F.pmod(F.xxhash64("query"), "rows").cast("int"))
             .withColumn("block", every("blocks")).select("leaf", "block", "row", "query", "v"))

    def compare(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = []
        if len(candidates) and len(wanted):
            ids, own = candidates["node"].to_numpy(), wanted["query"].to_numpy()
            one, two = (_matrix(t["v"].combine_chunks()) for t in (wanted, candidates))
            rows = [(own[i], n, s) for i, n, s in _best(one, two, ids, k + 1)]
        return pa.table({
            "query": pa.array(np.repeat([r[0] for r in rows], [len(r[1]) for r in rows]).astype(np.int64)),
            "node": np.concatenate([r[1] for r in rows] or [np.empty(0, np.int64)]),
            "score": np.concatenate([r[2] for r in rows] or [np.empty(0)])})

    keys = ["leaf", "block", "row"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query long, node long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = found.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1).drop("_n")
    near = found.join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(near, F.col("node") == F.col("query")).where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _calibrate(filed: DataFrame, queries: DataFrame, tree: Tree, held: dict[int, int], k: int) -> int:
    """The fewest leaf visits with which the sampled queries find RECALL of their true neighbours."""
    some = [(r.query, np.array(r.v)) for r in bounded_sample(queries, "query", CALIBRATION).collect()]
    if not some:
        return 1
    points = np.array([v for _, v in some])

    def true(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, leaf = np.arange(len(batch)), batch["leaf"].to_numpy()
            for i, at, score in _best(points, _matrix(batch["v"]), ids, k):
                yield pa.record_batch({"query": np.full(len(at), i), "leaf": leaf[at], "score": score})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "leaf")
    nearest = (
        filed.mapInArrow(true, "query long, leaf int, score double")
        .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k).select("query", "leaf").toPandas()
    )
    place = [{leaf: n for n, leaf in enumerate(tree.walk(v, len(tree.children), held, 0), 1)} for v in points]
    needed = np.sort([place[q][leaf] for q, leaf in zip(nearest["query"], nearest["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))])


def searched_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all vectors."""
    return search(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
