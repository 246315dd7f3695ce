"""Toxic passages by maximum-scoring segment search.

Each word has a log-odds score between toxic and clean text under Dirichlet priors; words outside the model, and
all words on average in clean text, score below zero.  A linear scan then finds every maximal segment whose score
cannot be raised by growing or shrinking it.  How high the best segment of clean text of n words gets follows an
extreme-value law, so a document's segments become one number that is comparable between short and long texts, and a
logistic curve turns that into the probability of the toxic label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.common import bounded_sample, table
from fraglens.llm.words import LETTERS, Words, mix, slices, words

#: Most labelled documents that the word scores and the final curve are fitted on.
TRAINING_DOCS = 50_000
#: Weight of the pooled word frequencies in the Dirichlet prior, as a multiple of the smaller class.
PRIOR_WEIGHT = 1.0
#: Standard errors by which a word's log-odds must differ from zero to count.
SIGNIFICANT = 3.0
#: Score of a word outside the model: what keeps segments from growing over clean text.
DRIFT = -0.05
#: Two-sided: the label is 1 if the probability reaches this.
DECISION = 0.5


class Model(NamedTuple):
    keys: np.ndarray  # sorted word hashes
    scores: np.ndarray
    rate: float  # decay of the extreme-value law
    slope: float
    offset: float


def segments(at: np.ndarray, score: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score), in one pass over the scored words.

    ``at`` holds the positions of words with a score; each word between them scores DRIFT.  Every candidate keeps
    the running total before its start and at its end; a new one is merged with the nearest earlier candidate that
    starts lower and ends lower than it.  Candidates also keep the place of the nearest earlier one that starts lower,
    so the search skips those in between and the whole scan stays linear.
    """
    found: list[list[float]] = []  # start, end, total before the start, total at the end, nearest earlier lower start
    total, last = 0.0, -1
    for where, value in zip(at.tolist(), score.tolist()):
        total += DRIFT * (where - last - 1)
        last = where
        if value <= 0:
            total += value
            continue
        new = [where, where, total, total + value, -1]
        total += value
        j = len(found) - 1
        while j >= 0:
            if found[j][2] >= new[2]:
                j = found[j][4]
            elif found[j][3] >= new[3]:
                break
            else:
                new = [found[j][0], new[1], found[j][2], new[3], -1]
                del found[j:]
                j -= 1
        new[4] = j
        found.append(new)
    return [(int(a), int(b), high - low) for a, b, low, high, _ in found]


def _scored(model: Model, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the words in the model, and their scores."""
    if not len(model.keys) or not len(found.hash):
        return np.empty(0, np.int64), np.empty(0)
    slot = np.minimum(np.searchsorted(model.keys, found.hash), len(model.keys) - 1)
    at = np.flatnonzero(model.keys[slot] == found.hash)
    return at, model.scores[slot[at]]


def _evidence(model: Model, column: pa.Array) -> Iterator[tuple]:
    """Per slice of rows: the slice, the extreme-value evidence, and each row's segments (words counted from 0)."""
    for part in slices(column):
        n = len(part.offsets) - 1
        found = words(part, LETTERS, fold=True)
        size = np.bincount(found.row, minlength=n)
        before = np.concatenate([[0], np.cumsum(size)])
        at, score = _scored(model, found)
        cut = np.searchsorted(found.row[at], np.arange(n + 1)) if len(at) else np.zeros(n + 1, np.int64)
        evidence, spans = -np.log(np.maximum(size, 1.0)), [[] for _ in range(n)]
        for i in np.flatnonzero(np.diff(cut)):
            own = slice(cut[i], cut[i + 1])
            spans[i] = segments(at[own] - before[i], score[own])
            if spans[i]:
                # the chance that clean text holds none of these segments falls with the sum of what exceeds the expected best
                excess = model.rate * np.array([s for _, _, s in spans[i]]) - np.log(max(size[i], 1))
                evidence[i] = max(excess.max(), excess[excess > 0].sum())
        # one long toxic text must not outweigh a thousand short ones when the curve is fitted
        yield part, np.arcsinh(evidence), spans


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.where("toxic is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
    known = bounded_sample(known.where(~held_out("_id")), "_id", TRAINING_DOCS)
    return docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_id")).select("text", "toxic")


def held_out(key: str):
    """A fifth of all documents, kept from training to measure the result."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False) > 0
        for part in slices(batch.column("text")):
            found = words(part, LETTERS, fold=True)
            row = found.row.astype(np.uint64)
            _, once = np.unique(mix(found.hash + row), return_index=True)  # a document counts a word once
            keys, slot = np.unique(found.hash[once], return_inverse=True)
            bad = np.bincount(slot, toxic[part.first : part.last][found.row[once]], minlength=len(keys)).astype(np.int64)
            both = np.bincount(slot, minlength=len(keys))
            yield pa.record_batch({"word": keys.view(np.int64), "toxic": bad, "clean": both - bad})


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Word scores, the extreme-value decay and the curve, from labelled documents that aren't held out.

    Without documents of both labels the model is empty and every document scores near 0.
    """
    sample = _sample(docs, labels)
    counts = (
        sample.mapInArrow(_count_words, "word long, toxic long, clean long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    bad, good = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    nothing = Model(np.empty(0, np.uint64), np.empty(0), 1.0, 1.0, -10.0)
    if not bad or not good:
        return nothing
    weight = PRIOR_WEIGHT * min(bad, good)
    prior = F.lit(weight) * (F.col("toxic") + F.col("clean")) / F.lit(bad + good)

    def odds(n, total):
        return F.log((n + prior) / (F.lit(total + weight) - n - prior))

    rated = (
        counts.withColumn("score", odds(F.col("toxic"), bad) - odds(F.col("clean"), good))
        .withColumn("error", F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)))
        .where(F.abs("score") > SIGNIFICANT * F.col("error"))
        .select("word", "score", (F.col("clean") / F.lit(good)).alias("share")).toPandas()
    )
    keys = rated.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    scores = rated.score.to_numpy(float)[order]
    model = Model(keys[order], scores, _decay(scores, rated.share.to_numpy(float)[order]), 1.0, 0.0)

    def observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").cast(pa.int64())
            for part, evidence, _ in _evidence(model, batch.column("text")):
                yield pa.record_batch({"evidence": evidence, "toxic": toxic.slice(part.first, part.last - part.first)})

    seen = sample.mapInArrow(observed, "evidence double, toxic long").toPandas()
    return model._replace(**_curve(seen.evidence.to_numpy(), seen.toxic.to_numpy() > 0))


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The rate at which high segment scores become rare in clean text: where the mean of exp(rate * score) is 1."""
    rest = max(0.0, 1 - share.sum())
    mean = lambda r: (share * np.exp(r * scores)).sum() + rest * np.exp(r * DRIFT)
    low, high = 1e-3, 5.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return low


def _curve(evidence: np.ndarray, toxic: np.ndarray) -> dict[str, float]:
    """Logistic regression of the label on the evidence, by Newton's method with a slight pull towards zero."""
    centre, scale = evidence.mean(), evidence.std() or 1.0
    x = np.column_stack([np.ones(len(evidence)), (evidence - centre) / scale])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1, x.T @ (p - toxic) + 0.1 * w)
    return {"slope": float(w[1] / scale), "offset": float(w[0] - w[1] * centre / scale)}


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted, and its toxic segments.

    ``segments`` lists (first word, last word, score) of every maximal segment, words being runs of letters counted
    from 0.  A NULL or empty text holds no segment and scores as a clean text.  Labels are read for training only.
    """
    model = fit(docs, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            for part, evidence, spans in _evidence(model, batch.column("text")):
                p = 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.offset, -30, 30)))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(part.first, part.last - part.first),
                    "score": p,
                    "segments": pa.array([[dict(zip(("first", "last", "score"), s)) for s in row] for row in spans], span),
                })

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, score double, segments array<struct<first:int,last:int,score:double>>")
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                        (F.col("score") >= DECISION).cast("int").alias("predicted"), "segments")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity."""
    return score(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
