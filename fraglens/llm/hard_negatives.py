"""Hard negatives by an exact search over boxes of an R-tree packed by Sort-Tile-Recursive.

For an anchor, a hard negative of one of its positives is a row of another label that scores a little below the positive.
Rows are tiled into pages: sorted by one coordinate and cut into slabs, each slab by the next coordinate, and so on.
Inside a task the rows of a page are packed the same way into leaves under a small tree.  The least and greatest value of
each coordinate give an interval for the inner product of an anchor with anything in a box.  A priority queue opens the
box that promises most; boxes outside the wanted range of scores, or strictly below the k-th best row found, stay shut.

An anchor first meets a bounded sample of the rows.  The scores found there are a lower limit to begin with, so that most pages
never see the anchor.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraglens.llm.common import bounded_sample, store

POSITIVES = NEGATIVES = 5
#: A negative's score lies between this percentage of the positive's score and the score itself.
LEAST_PERCENT = 80
#: Most rows that page borders are taken from and that anchors meet first.
SAMPLE = 8_192
#: Rows of a page, as long as there are no more than PAGES_MOST of them; their boxes are sent to every task.
PAGE = 4_096
PAGES_MOST = 4_096
SLABS = 4
#: Most rows, and most anchors, that meet in one task at a time.
BLOCK = 8_192
LEAF = 128
FAN = 8
_LOW, _HIGH = -(1 << 62), 1 << 62
_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Boxes(NamedTuple):
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, vectors: np.ndarray, starts: np.ndarray) -> Boxes:
        """One box around each run of rows that begins at ``starts``."""
        return cls(np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts))

    def limits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each query can have with anything in each box."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


def spread_first(vectors: np.ndarray) -> np.ndarray:
    """The coordinates, most widely spread first."""
    return np.argsort(-vectors.std(0), kind="stable")


def pack(vectors: np.ndarray, size: int) -> np.ndarray:
    """An order of the rows in which every run of ``size`` rows fills one tile."""
    def tile(rows: np.ndarray, coordinates: np.ndarray) -> list[np.ndarray]:
        rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
        if len(rows) <= size or len(coordinates) == 1:
            return [rows]
        slab = size * max(1, -(-len(rows) // (size * SLABS)))
        return [part for at in range(0, len(rows), slab) for part in tile(rows[at : at + slab], coordinates[1:])]

    return np.concatenate(tile(np.arange(len(vectors)), spread_first(vectors))) if len(vectors) else np.arange(0)


class Borders:
    """Nested slab borders taken from a sample; they file any row under one page."""

    def __init__(self, sample: np.ndarray, pages: int):
        self.axes = spread_first(sample) if len(sample) else np.arange(0)
        self.tree = self._cut(sample, 0, pages)
        self.pages = 0
        self._number(self.tree)

    def _cut(self, rows: np.ndarray, depth: int, pages: int) -> dict:
        if pages < 2 or len(rows) < 2 * SLABS or depth >= len(self.axes):
            return {}
        values = np.sort(rows[:, self.axes[depth]])
        slabs = min(SLABS, pages)
        borders = np.unique(values[[len(values) * i // slabs for i in range(1, slabs)]])
        at = np.searchsorted(borders, rows[:, self.axes[depth]], "right")
        return {"borders": borders, "parts": [self._cut(rows[at == i], depth + 1, -(-pages // slabs)) for i in range(len(borders) + 1)]}

    def _number(self, node: dict) -> None:
        if node:
            for part in node["parts"]:
                self._number(part)
        else:
            node["page"] = self.pages
            self.pages += 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        out = np.zeros(len(vectors), np.int32)
        todo = [(self.tree, np.arange(len(vectors)), 0)]
        while todo:
            node, rows, depth = todo.pop()
            if "page" in node:
                out[rows] = node["page"]
                continue
            at = np.searchsorted(node["borders"], vectors[rows, self.axes[depth]], "right")
            todo += [(part, rows[at == i], depth + 1) for i, part in enumerate(node["parts"])]
        return out


class Tree:
    """The rows of one task under a tree of boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = pack(vectors, LEAF)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.levels, starts = [], np.arange(0, len(order), LEAF)
        boxes = Boxes.around(self.vectors, starts)
        while True:
            self.levels.append(boxes)
            if len(boxes.low) == 1:
                break
            starts = np.arange(0, len(boxes.low), FAN)
            boxes = Boxes(np.minimum.reduceat(boxes.low, starts), np.maximum.reduceat(boxes.high, starts))

    def search(self, queries: np.ndarray, wanted: list[tuple[int, bool, int, int, int]], k: int) -> Iterator[list[tuple[int, int]]]:
        """For each query its k best (score, id) among the wanted rows, ties to the smaller id.

        ``wanted`` has a label, whether rows must have it or must not, the least and the greatest score, and a score
        that the k-th best is known to reach: rows below it may be missing.
        """
        limits = [b.limits(queries) for b in self.levels]
        top = len(self.levels) - 1
        leaves = [slice(at, at + LEAF) for at in range(0, len(self.ids), LEAF)]
        for q, (label, same, low, high, floor) in enumerate(wanted):
            found: list[tuple[int, int]] = []
            queue = [(-limits[top][1][q, 0].item(), top, 0)]
            while queue:
                most, level, box = heapq.heappop(queue)
                least = max(low, floor, found[-1][0] if len(found) == k else low)
                if -most < least:
                    break
                if level:
                    inside = slice(box * FAN, box * FAN + FAN)
                    at_least, at_most = (x[q, inside] for x in limits[level - 1])
                    opened = ((at_least <= high) & (at_most >= least)).nonzero()[0]
                    for child, promise in zip(opened.tolist(), at_most[opened].tolist()):
                        heapq.heappush(queue, (-promise, level - 1, box * FAN + child))
                    continue
                rows = leaves[box]
                scores = self.vectors[rows] @ queries[q]
                # once k rows are found, few leaves hold a better one, so the other conditions are only tried on those rows
                near = (scores >= least).nonzero()[0]
                if not len(near):
                    continue
                scores = scores[near]
                fits = ((self.labels[rows][near] == label) == same) & (scores <= high)
                found += [(int(s), i) for s, i in zip(scores[fits].tolist(), self.ids[rows][near[fits]].tolist())]
                found = sorted(found, key=lambda x: (-x[0], x[1]))[:k]
            yield found


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.asarray(column.flatten(), kind).reshape(len(column), -1)


def _whole(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and v, the components times ``scale`` rounded down, of the rows that take part."""
    fine = vectors.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("v"),
    ).where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return fine.select("vec_id", "label", F.transform("v", lambda x: F.floor(F.lit(float(scale)) * x)).alias("v"))


class Index:
    """Rows (vec_id, label, v) filed under pages, with what tasks need to know about these."""

    def __init__(self, rows: DataFrame, greatest: int):
        self.kept = store(rows.sparkSession)
        total = rows.count()
        sample = bounded_sample(rows, "vec_id", SAMPLE).toPandas()
        size = len(sample.v[0])
        self.vector = rows.schema["v"].dataType.simpleString()
        # doubles hold whole numbers up to 2 ** 53 exactly and multiply much faster
        self.kind = kind = np.float64 if size * float(greatest) ** 2 < 2**53 else np.int64
        self.seen = (np.array(sample.v.tolist(), kind), sample.label.to_numpy())
        borders = Borders(self.seen[0], min(PAGES_MOST, -(-total // PAGE)))

        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    yield batch.append_column("page", pa.array(borders.file(_matrix(batch["v"], kind))))

        def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    order = np.argsort(batch["page"].to_numpy(), kind="stable")
                    pages, starts, counts = np.unique(batch["page"].to_numpy()[order], return_index=True, return_counts=True)
                    boxes = Boxes.around(_matrix(batch["v"], np.int64)[order], starts)
                    yield pa.record_batch({"page": pages, "n": counts, "low": pa.array(boxes.low.tolist(), pa.list_(pa.int64())),
                                           "high": pa.array(boxes.high.tolist(), pa.list_(pa.int64()))})

        self.filed = self.kept.materialize(rows.mapInArrow(file, f"vec_id long, label long, v {self.vector}, page int"), "filed")
        parts = self.kept.materialize(self.filed.mapInArrow(surround, "page int, n long, low array<long>, high array<long>"), "parts")
        edges = (
            parts.select("page", F.posexplode(F.arrays_zip("low", "high")).alias("at", "edge")).groupBy("page", "at")
            .agg(F.min("edge.low").alias("low"), F.max("edge.high").alias("high"))
            .groupBy("page").agg(F.array_sort(F.collect_list(F.struct("at", "low", "high"))).alias("box"))
        )
        pages = parts.groupBy("page").agg(F.sum("n").alias("n")).join(edges, "page").select("page", "n", "box.low", "box.high").toPandas()
        self.sizes = dict(zip(pages.page.tolist(), pages.n.tolist()))
        self.pages = pages.page.to_numpy(np.int32)
        self.boxes = Boxes(np.array(pages.low.tolist(), kind), np.array(pages.high.tolist(), kind))

    def best(self, asked: DataFrame, same: bool, k: int, name: str) -> DataFrame:
        """ask, high, id and score: the k best rows with ``same`` or another label and a score in [low, high].

        ``asked`` has ask, label, v, low and high; (ask, high) is its key.  Ties go to the smaller id.
        """
        spark, kind, boxes, pages = asked.sparkSession, self.kind, self.boxes, self.pages
        sample, labels = self.seen

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, len(whole), 256):
                    batch = whole.slice(at, 256)
                    queries, low, high = _matrix(batch["v"], kind), batch["low"].to_numpy(), batch["high"].to_numpy()
                    scores = queries @ sample.T
                    fits = (labels[None] == batch["label"].to_numpy()[:, None]) == same
                    fits &= (scores >= low[:, None]) & (scores <= high[:, None])
                    floor = np.full(len(batch), _LOW)
                    if len(sample) >= k:
                        kth = np.partition(np.where(fits, scores, _LOW), len(sample) - k, axis=1)[:, len(sample) - k]
                        floor = kth.astype(np.int64)
                    least, most = boxes.limits(queries)
                    opened = (most >= np.maximum(low, floor)[:, None]) & (least <= high[:, None])
                    yield batch.append_column("floor", pa.array(floor)).append_column(
                        "page", pa.array([pages[row].tolist() for row in opened], pa.list_(pa.int32())))

        routed = asked.select("ask", "label", "v", "low", "high").mapInArrow(
            route, f"ask long, label long, v {self.vector}, low long, high long, floor long, page array<int>")
        routed = self.kept.materialize(routed.withColumn("page", F.explode("page")), f"routed-{name}")
        askers = {r.page: r["count"] for r in routed.groupBy("page").count().collect()}
        cut = [(p, -(-n // BLOCK), -(-askers[p] // BLOCK)) for p, n in self.sizes.items() if p in askers]
        cut = F.broadcast(spark.createDataFrame(cut, "page int, blocks int, rows int"))  # at most PAGES_MOST rows
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        keys = ["page", "block", "row"]
        left = (self.filed.join(cut, "page").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
                .withColumn("row", every("rows")).select(*keys, "vec_id", "label", "v"))
        right = (routed.join(cut, "page").withColumn("row", F.pmod(F.xxhash64("ask", "high"), "rows").cast("int"))
                 .withColumn("block", every("blocks")).select(*keys, "ask", "label", "v", "low", "high", "floor"))

        def search(rows: pa.Table, asks: pa.Table) -> pa.Table:
            out: list[tuple[int, int, int, int]] = []
            if len(rows) and len(asks):
                rows, asks = rows.combine_chunks(), asks.combine_chunks()
                vectors, queries = (_matrix(t["v"].combine_chunks(), kind) for t in (rows, asks))
                tree = Tree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors)
                label, low, high, floor = (asks[c].to_pylist() for c in ("label", "low", "high", "floor"))
                wanted = [(x, same, y, z, f) for x, y, z, f in zip(label, low, high, floor)]
                for ask, top, found in zip(asks["ask"].to_pylist(), high, tree.search(queries, wanted, k)):
                    out += [(ask, top, i, s) for s, i in found]
            return pa.table([pa.array([r[i] for r in out], pa.int64()) for i in range(4)], ["ask", "high", "id", "score"])

        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "ask long, high long, id long, score long")
        order = Window.partitionBy("ask", "high").orderBy(F.desc("score"), "id")
        return self.kept.materialize(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), f"best-{name}")


def mine(vectors: DataFrame, is_anchor: Column, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of every hard negative.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition on vec_id and label.  Components are scaled and rounded
    down to whole numbers, so scores are exact; they must fit 64 bits.  An anchor's positives are the POSITIVES other rows of its label that
    score highest.  The negatives of each are the NEGATIVES best rows of other labels that score between LEAST_PERCENT
    percent of its score and the score itself; a positive below 0 has none.  Ties go to the smaller vec_id; fewer rows are returned if there
    are no more.  Rows with a NULL vec_id, label or vector, with a NULL or non-finite component, or of another length
    than most take no part; of rows with the same vec_id the one with the least label and vector counts.  Without anchors the result is
    empty.
    """
    spark = vectors.sparkSession
    kept = store(spark)
    fine = _whole(vectors, scale)
    usual = fine.where("size(v) > 0").groupBy(F.size("v").alias("n")).agg(
        F.count("*").alias("rows"), F.max(F.array_max(F.transform("v", lambda x: F.abs(x)))).alias("greatest")
    ).orderBy(F.desc("rows"), "n").first()
    if usual is None:
        return spark.createDataFrame([], _MINED)
    narrow = "array<smallint>" if usual.greatest < 1 << 15 else "array<bigint>"
    fine = fine.where(F.size("v") == usual.n).select("vec_id", "label", F.col("v").cast(narrow).alias("v"))
    fine = kept.materialize(fine.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("r")).select("vec_id", "r.*"), "vectors")
    # of equal rows only those with the smallest ids can be among the best
    copies = Window.partitionBy("v", "label").orderBy("vec_id")
    most = max(POSITIVES + 1, NEGATIVES)
    rows = kept.materialize(fine.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= most).drop("_n"), "rows")

    anchors = fine.where(is_anchor)
    asked = kept.materialize(anchors.groupBy("v", "label").agg(F.min("vec_id").alias("ask")), "asked")
    if asked.isEmpty():
        return spark.createDataFrame([], _MINED)
    index = Index(rows, usual.greatest)
    positives = index.best(asked.withColumn("low", F.lit(_LOW)).withColumn("high", F.lit(_HIGH)), True, POSITIVES + 1, "positives")
    order = Window.partitionBy("anchor_id").orderBy("rank")
    pairs = (
        anchors.join(asked, ["v", "label"]).select(F.col("vec_id").alias("anchor_id"), "ask").join(positives, "ask")
        .where("id <> anchor_id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= POSITIVES)
        .select("ask", "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    )
    pairs = kept.materialize(pairs, "pairs")
    ranges = pairs.where("positive_score >= 0").select("ask", F.col("positive_score").alias("high")).distinct().withColumn(
        "low", F.expr(f"high - (high div 100 * {100 - LEAST_PERCENT} + high % 100 * {100 - LEAST_PERCENT} div 100)"))
    negatives = index.best(kept.materialize(ranges.join(asked, "ask"), "ranges"), False, NEGATIVES, "negatives")
    return pairs.join(negatives.withColumnRenamed("high", "positive_score"), ["ask", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
