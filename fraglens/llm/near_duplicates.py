"""Exact Jaccard join of texts on word 5-grams, by prefixes of token combinations.

Two sets whose overlap is high must share a token among the first few of each, in any common order.  Rare 5-grams
come first in the order here and are indexed one by one.  Those that very many texts hold (licence lines, families of
near copies) come last; if the first shared one is frequent, so are all shared ones, and then a slightly longer prefix
must share two of the same class: so they are indexed in pairs, and a single frequent 5-gram brings no texts together.
Candidates are verified on their whole sets.

Texts with equal sets are one node.  The result is the components of the link graph, so a family of near copies is
first tied to the text that the others deviate from least, and only candidates in different components are compared
after that.  No link between components is missed: a pair is only passed over if the places of the shared 5-grams, or
bitmaps of the sets whose differing bits never outnumber the 5-grams that differ, show that it can't link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraglens.llm.common import small_side, store, table
from fraglens.llm.components import components
from fraglens.llm.words import mix, slices, windows, words

SHINGLE = 5
#: Texts that hold a 5-gram from which on it counts as frequent, and the most frequent ones that are told apart.
FREQUENT = 200
FREQUENT_MOST = 100_000
_KEPT_COUNTS = 1 << 20
_BITS = ("bits0", "bits1", "bits2", "bits3")
#: Tasks that look through the texts of one pair of frequent 5-grams, which a third of all texts may hold.
_SHARES = 64


#: Set size from which 256 bits are too few to tell sets apart, so that a wider bitmap is kept as well.
_LARGE = 512


def _bitmap(grams: np.ndarray, power: int = 8) -> np.ndarray:
    """2 ** power bits, each telling whether an odd number of the set's 5-grams falls on it."""
    at = (grams >> np.uint64(64 - power)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=1 << power) % 2 == 1).view(np.int64)


def _sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Per slice: its first row, and each row's sorted distinct 5-grams (a shorter text's whole word sequence)."""
    for part in slices(column):
        n = len(part.offsets) - 1
        found = words(part, fold=True)
        keys, first = windows(found.hash, found.row, SHINGLE)
        cut = np.searchsorted(found.row[first], np.arange(n + 1))
        size = np.bincount(found.row, minlength=n)
        before = np.concatenate([[0], np.cumsum(size)])
        rows = [np.unique(keys[cut[i] : cut[i + 1]]) for i in range(n)]
        for i in np.flatnonzero((size > 0) & (size < SHINGLE)):
            rows[i] = windows(found.hash[before[i] : before[i + 1]], np.zeros(size[i]), int(size[i]))[0]
        yield part.first, rows


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set size and 128-bit set key, and how many of the task's texts hold its more common 5-grams."""
    pending: list[np.ndarray] = []
    waiting = 0
    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def merge() -> tuple[np.ndarray, np.ndarray]:
        new, times = np.unique(np.concatenate(pending or [keys[:0]]), return_counts=True)
        pending.clear()
        at = np.minimum(np.searchsorted(keys, new), max(0, len(keys) - 1))
        known = keys[at] == new if len(keys) else np.zeros(len(new), bool)
        counts[at[known]] += times[known]
        place = np.searchsorted(keys, new[~known])
        return np.insert(keys, place, new[~known]), np.insert(counts, place, times[~known])

    for batch in batches:
        for first, rows in _sets(batch.column("text")):
            total = [(int(mix(r).sum()), int(mix(r ^ np.uint64(0x5BD1E995)).sum())) if len(r) else (0, 0) for r in rows]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(first, len(rows)),
                "n": pa.array([len(r) for r in rows], pa.int64()),
                "key1": np.array([t[0] for t in total], np.uint64).view(np.int64),
                "key2": np.array([t[1] for t in total], np.uint64).view(np.int64),
                "shingle": pa.nulls(len(rows), pa.int64()),
                "wide": pa.array([_bitmap(r, 12) if len(r) > _LARGE else None for r in rows], pa.list_(pa.int64())),
                **dict(zip(_BITS, np.array([_bitmap(r) for r in rows]).reshape(-1, 4).T.copy())),
            })
            pending += rows
            waiting += sum(map(len, rows))
            if waiting > _KEPT_COUNTS:
                keys, counts = merge()
                waiting = 0
                if len(keys) > _KEPT_COUNTS:  # what is still single this late can't be common in this task
                    keys, counts = keys[counts > 1], counts[counts > 1]
    keys, counts = merge()
    keys, counts = keys[counts > 1], counts[counts > 1]
    none = pa.nulls(len(keys), pa.int64())
    yield pa.record_batch({"doc_id": none, "n": counts, "key1": none, "key2": none, "shingle": keys.view(np.int64),
                           "wide": pa.nulls(len(keys), pa.list_(pa.int64())), **{b: none for b in _BITS}})


def _signatures(frequent: np.ndarray):
    """``frequent``: hashes of frequent 5-grams, the most frequent last."""
    sorted_at = np.argsort(frequent)
    by_hash = frequent[sorted_at]

    def of(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n = len(grams)
        short = n - -(-4 * n // 5) + 1
        slot = np.minimum(np.searchsorted(by_hash, grams), max(0, len(by_hash) - 1))
        common = by_hash[slot] == grams if len(by_hash) else np.zeros(n, bool)
        rare, often = grams[~common], frequent[np.sort(sorted_at[slot[common]])] if common.any() else grams[:0]
        yield rare[:short], np.arange(min(short, len(rare)))
        if len(rare) >= short:
            return
        band = int(np.log(n) / np.log(1.25))
        for level in (band, band + 1):  # texts that link differ by one level at most
            classes = max(1, int(0.05 * 1.25**level))
            prefix = often[: short + classes - len(rare)]
            kind = mix(prefix) % np.uint64(classes)
            for k in np.unique(kind):
                at = np.flatnonzero(kind == k)
                if len(at) < 2:
                    continue
                one, two = np.array(list(combinations(at, 2))).T
                key = mix(mix(prefix[one] + np.uint64(level)) + prefix[two])
                yield key, np.maximum(0, two + len(rare) - classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, rows in _sets(batch.column("text")):
                keys, at, doc, size, share = [], [], [], [], []
                for i, grams in enumerate(rows):
                    for paired, (key, place) in enumerate(of(grams) if len(grams) else ()):
                        share.append(np.full(len(key), 1 + ids[first + i] % _SHARES if paired else 0, np.int32))
                        keys.append(key)
                        at.append(place)
                        doc.append(np.full(len(key), ids[first + i]))
                        size.append(np.full(len(key), len(grams), np.int32))
                if keys:
                    yield pa.record_batch({
                        "signature": np.concatenate(keys).view(np.int64), "doc": np.concatenate(doc),
                        "n": np.concatenate(size), "at": np.concatenate(at).astype(np.int32),
                        "share": np.concatenate(share)})

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for one, two in zip(batch.column("set_a"), batch.column("set_b")):
            one, two = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, two))
            both = np.concatenate([one, two])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            kept.append(100 * shared >= 80 * (len(both) - shared))
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(kept, pa.bool_()))


def _grams_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, rows in _sets(batch.column("text")):
            yield pa.record_batch({"id": batch.column("doc_id").slice(first, len(rows)),
                                   "set": pa.array([r.tobytes() for r in rows], pa.binary())})


def _verify(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The stored ``pairs`` (a, b) that link."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    ids = small_side(store(texts.sparkSession).materialize(ids, "ids"))
    sets = texts.join(ids, F.col("doc_id") == F.col("id"), "left_semi").mapInArrow(_grams_only, "id long, set binary")
    one = sets.select(F.col("id").alias("a"), F.col("set").alias("set_a"))
    two = sets.select(F.col("id").alias("b"), F.col("set").alias("set_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "set_a", "set_b").mapInArrow(_compare, "a long, b long")


def _can_link(n: str, at: str, m: str, to: str):
    """Whether sets of sizes n and m whose first shared tokens stand at these places can still overlap enough."""
    most = F.least(F.col(n) - F.col(at), F.col(m) - F.col(to))
    return 9 * most >= 4 * (F.col(n) + F.col(m))


def _wide_bits_allow(pairs: DataFrame, survey: DataFrame) -> DataFrame:
    """The pairs (a, b) that the wide bitmaps of large sets don't rule out."""
    wide = survey.where("wide is not null").select("doc_id", "n", "wide").dropDuplicates(["doc_id"])
    for side in ("a", "b"):
        pairs = pairs.join(wide.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("wide").alias(f"wide_{side}")),
                           side, "left")
    differing = F.aggregate(F.zip_with("wide_a", "wide_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)
    return pairs.where(F.coalesce(9 * differing <= F.col("n_a") + F.col("n_b"), F.lit(True))).select("a", "b")


def _bits_allow(sizes):
    """Whether sets of these sizes together can link, given that each differing bit takes a 5-gram only one has."""
    return 9 * sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"other_{b}"))) for b in _BITS), F.lit(0)) <= sizes


def join(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the least doc_id reachable over links.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a text of fewer than five words is one
    5-gram of all its words.  Texts link when 100 * intersection >= 80 * union.  Texts without words, NULL ones
    included, have no 5-gram and are their own component.  Rows with the same doc_id and text give the same result.
    """
    spark = docs.sparkSession
    kept = store(spark)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    survey = kept.materialize(
        texts.mapInArrow(_survey, "doc_id long, n long, key1 long, key2 long, shingle long, wide array<long>, "
                         + ", ".join(f"{b} long" for b in _BITS)), "survey")
    frequent = (
        survey.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
        .orderBy(F.desc("n"), "shingle").limit(FREQUENT_MOST).toPandas()
    )
    known = survey.where("shingle is null").drop("shingle", "wide")
    same = ["n", "key1", "key2"]
    nodes = kept.materialize(known.where("n > 0").groupBy(*same, *_BITS).agg(F.min("doc_id").alias("node")), "nodes")
    copies = known.drop(*_BITS).join(nodes, same, "left").where("node is null or node <> doc_id").select(F.col("doc_id").alias("id")).distinct()
    single = texts.join(small_side(kept.materialize(copies, "copies")), F.col("doc_id") == F.col("id"), "left_anti")

    index = single.mapInArrow(_signatures(frequent.shingle.to_numpy(np.int64)[::-1].view(np.uint64).copy()),
                              "signature long, doc long, n int, at int, share int")
    # single 5-grams that one text holds go at once; pairs of frequent ones, which may be hot, are only counted below
    index = kept.materialize(
        index.withColumn("texts", F.count("*").over(Window.partitionBy("signature", "share")))
        .where("texts > 1 or share > 0").drop("texts", "share"), "index")
    pivots = (
        index.groupBy("signature").agg(F.min(F.struct("at", "n", "doc")).alias("pivot"), F.count("*").alias("texts"))
        .where("texts > 1").select("signature", F.col("pivot.doc").alias("to"), F.col("pivot.n").alias("m"), F.col("pivot.at").alias("place"))
    )
    maps = nodes.select("node", F.col("n").alias("size"), *_BITS)
    pairs = (
        index.join(pivots, "signature").where("doc <> to").where(_can_link("n", "at", "m", "place"))
        .select(F.least("doc", "to").alias("a"), F.greatest("doc", "to").alias("b")).distinct()
        .join(maps, F.col("a") == F.col("node")).drop("node")
        .join(maps.select(*[F.col(c).alias(f"other_{c}") for c in maps.columns]), F.col("b") == F.col("other_node"))
        .where(_bits_allow(F.col("size") + F.col("other_size"))).select("a", "b")
    )
    pairs = kept.materialize(_wide_bits_allow(pairs, survey), "pairs")
    links = kept.materialize(_verify(texts, pairs), "links")
    roots = kept.materialize(components(links), "roots")

    named = (
        index.select("signature", "doc", "n", "at").join(roots, F.col("doc") == F.col("node"), "left")
        .select("signature", "doc", "n", "at", F.coalesce("root", "doc").alias("part"))
    )
    split = named.groupBy("signature").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    named = named.join(split.select("signature"), "signature", "left_semi")
    named = kept.materialize(named.join(nodes.select(F.col("node").alias("doc"), *_BITS), "doc"), "open")
    other = named.select("signature", F.col("doc").alias("to"), F.col("n").alias("m"), F.col("at").alias("place"),
                         F.col("part").alias("other"), *[F.col(b).alias(f"other_{b}") for b in _BITS])
    rest = (
        named.join(other, "signature").where("part < other").where(_can_link("n", "at", "m", "place"))
        .where(_bits_allow(F.col("n") + F.col("m")))
        .select(F.least("doc", "to").alias("a"), F.greatest("doc", "to").alias("b")).distinct()
        .join(pairs, ["a", "b"], "left_anti")
    )
    more = _verify(texts, kept.materialize(_wide_bits_allow(rest, survey), "rest"))
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    classes = nodes.join(roots, "node", "left").select(*same, F.coalesce("root", "node").alias("component_id"))
    return known.join(classes, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def joined_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near-equal texts that every document belongs to."""
    return join(table(spark, tables_dir, "documents"))
