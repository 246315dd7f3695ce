"""Tokens per section of a document, from one encoding of the whole document.

Encoding sections on their own would count other tokens than a model sees.  Here the whole text is encoded once, each
token is mapped back to the span of text it covers, and these spans are joined with the spans of the sections.  A
token that crosses a section's end goes to one section by an explicit rule, so the counts add up to the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.bpe import Codec, default_ranks, read_ranks
from fraglens.llm.common import table

RULES = ("first", "last", "most")


def allocate(tokens: np.ndarray, sections: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """The number of tokens of each section, and how many tokens cross a boundary.

    ``tokens`` and ``sections`` hold the ascending ends of spans that start at 0 and leave no gap.  ``first`` gives a
    crossing token to the section where it starts, ``last`` to the one where it ends, ``most`` to the one that holds
    most of it, the earlier one if two hold as much.
    """
    starts = np.concatenate([[0], tokens[:-1]])
    first = np.searchsorted(sections, starts, "right")
    last = np.searchsorted(sections, tokens, "left")
    crossing = np.flatnonzero(first != last)
    home = last if rule == "last" else first.copy()
    if rule == "most":
        for i in crossing:
            ends = np.minimum(sections[first[i] : last[i] + 1], tokens[i])
            home[i] = first[i] + int(np.argmax(np.diff(ends, prepend=starts[i])))
    return np.bincount(home, minlength=len(sections)), len(crossing)


def count_by_section(docs: DataFrame, separator: str = "\n", rule: str = "most",
                     ranks_path: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_sections, section_tokens (in order) and n_crossing.

    A section ends after each ``separator`` and at the end of the text.  A NULL or empty text has no section and no
    token; repeated rows give repeated results; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks, mark = read_ranks(ranks_path or default_ranks()), separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(ranks)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                if not text:
                    rows.append((0, [], 0))
                    continue
                sizes = [len(s) + len(mark) for s in text.encode().split(mark)]
                sizes[-1] -= len(mark)
                ends = np.cumsum(sizes[:-1] if not sizes[-1] else sizes)
                ids = codec.encode(text)
                counts, crossing = allocate(np.cumsum(codec.lengths[ids]), ends, rule)
                rows.append((len(ids), counts, crossing))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([r[0] for r in rows], pa.int64()),
                "n_sections": pa.array([len(r[1]) for r in rows], pa.int64()),
                "section_tokens": pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                "n_crossing": pa.array([r[2] for r in rows], pa.int64()),
            })

    schema = "doc_id long, n_tokens long, n_sections long, section_tokens array<long>, n_crossing long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def counted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document by line."""
    return count_by_section(table(spark, tables_dir, "documents"))
