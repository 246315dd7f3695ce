"""Quality rules: counts of each text's words, symbols and repeats, and how much it reads like trusted text.

A text's score is the log-likelihood ratio of its hashed byte n-grams between two multinomials, one over trusted
texts and one over the whole corpus, divided by the number of n-grams.  The corpus counts cover every document.
The trusted side is fitted on all texts that ``labels`` marks as good.  The threshold lies as far below a low quantile of
their scores as the median lies above it, so that clean text passes; the same inputs always give the same verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.common import small_side, store, table
from fraglens.llm.words import NON_NEWLINE, NON_SPACE, Slice, mix, per_row, repeated, slices, windows, words

GRAM = 3
BUCKETS = 1 << 16
#: The quantile of the trusted documents' scores that the threshold is set by.
TRUSTED_LOW = 0.002
#: Steps per unit of score that the quantiles are told apart by, so that their memory doesn't grow with the documents.
STEPS = 10_000
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def grams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of each run of GRAM bytes within a row, and its row."""
    n = len(part.data) - GRAM + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    key = np.zeros(n, np.uint32)
    for i in range(GRAM):
        key = key * np.uint32(0x01000193) + part.data[i : i + n] + np.uint32(1)
    key = (key * np.uint32(0x9E3779B1)) >> np.uint32(16)
    row = np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))
    whole = row[:n] == row[GRAM - 1 :]
    return key[whole], row[:n][whole]


def base_counts(part: Slice) -> dict[str, np.ndarray]:
    n = len(part.offsets) - 1
    if not len(part.data):
        return {c: np.zeros(n, np.int64) for c in COUNTS}
    found = words(part)
    character = (part.data & 0xC0) != 0x80
    lines = words(part, NON_NEWLINE)
    filled = np.concatenate([[0], np.cumsum(NON_SPACE[part.data])])
    kept = filled[lines.end] > filled[lines.start]
    line_keys = mix(lines.hash[kept] + lines.row[kept].astype(np.uint64))
    _, first = np.unique(line_keys, return_index=True)
    again = np.ones(len(line_keys), bool)
    again[first] = False
    keys, at = windows(found.hash, found.row, WINDOW)
    at = at[repeated(mix(keys + found.row[at].astype(np.uint64)))]
    cover = np.zeros(len(found.hash) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + WINDOW, -1)
    covered = np.cumsum(cover)[:-1] > 0
    return {
        "n_words": np.bincount(found.row, minlength=n),
        "word_chars": per_row(character & NON_SPACE[part.data], part.offsets),
        "n_symbols": per_row(SYMBOLS[part.data], part.offsets),
        "n_dup_lines": np.bincount(lines.row[kept][again], minlength=n),
        "n_repeat_words": np.bincount(found.row[covered], minlength=n),
    }


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        for part in slices(batch.column("text")):
            key, row = grams(part)
            total[0] += np.bincount(key, minlength=BUCKETS)
            total[1] += np.bincount(key[trusted[part.first : part.last][row]], minlength=BUCKETS)
    at = np.flatnonzero(total[0])
    yield pa.record_batch({"bucket": at, "corpus": total[0][at], "trusted": total[1][at]})


def _mean(weights: np.ndarray, part: Slice) -> np.ndarray:
    key, row = grams(part)
    n = len(part.offsets) - 1
    return np.bincount(row, weights[key], minlength=n) / np.maximum(1, np.bincount(row, minlength=n))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """The weight of each n-gram bucket and the score from which a text is kept.

    Without trusted texts every weight is 0 and every text is kept.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_id")).distinct()
    good = small_side(store(docs.sparkSession).materialize(good, "trusted"))
    flagged = docs.select("doc_id", "text").join(good, F.col("doc_id") == F.col("_id"), "left")
    flagged = flagged.select("text", F.col("_id").isNotNull().alias("trusted"))
    counts = (
        flagged.mapInArrow(_count_grams, "bucket long, corpus long, trusted long")
        .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas()
    )
    both = np.full((2, BUCKETS), 1.0)
    both[0, counts.bucket] += counts.corpus
    both[1, counts.bucket] += counts.trusted
    if both[1].sum() <= BUCKETS:
        return np.zeros(BUCKETS), 0.0
    weights = np.log(both[1] / both[1].sum()) - np.log(both[0] / both[0].sum())

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                yield pa.record_batch({"score": _mean(weights, part)})

    trusted = flagged.where("trusted and length(text) > 0").select("text").mapInArrow(scores, "score double")
    steps = trusted.groupBy((F.floor(F.col("score") * STEPS) / STEPS).alias("score")).agg(F.count(F.lit(1)).alias("n"))
    low, median = steps.agg(F.percentile("score", F.lit(TRUSTED_LOW), F.col("n")), F.percentile("score", F.lit(0.5), F.col("n"))).first()
    return weights, 2 * low - median if low is not None else 0.0


def rate(docs: DataFrame, labels: DataFrame, min_words: int = 20, max_repeat: int = 30) -> DataFrame:
    """One row per document: doc_id, the base counts, ``base_failed``, ``score`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words or with more than ``max_repeat`` percent of its
    words inside repeated 8-word windows; others are kept if their score reaches the fitted threshold.  A NULL text
    counts as empty and fails; repeated rows are rated alike; other columns are ignored.
    """
    weights, least = fit(docs, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                out = base_counts(part)
                failed = (out["n_words"] < min_words) | (100 * out["n_repeat_words"] > max_repeat * out["n_words"])
                score = _mean(weights, part)
                ids = batch.column("doc_id").slice(part.first, part.last - part.first)
                yield pa.record_batch(
                    {"doc_id": ids, **{c: out[c].astype(np.int64) for c in COUNTS}, "base_failed": failed,
                     "kept": ~failed & (score >= least), "score": score}
                )

    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's base counts and verdict."""
    return rate(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
