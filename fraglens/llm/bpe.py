"""Byte-level BPE encoding and decoding by tree reduction.

A long text is encoded as two halves, each by the same rule, and the halves are joined: a window around the seam
grows on both sides until it ends where a piece of the split pattern must end, whatever follows or precedes.  Pieces
are encoded on their own, so the tokens outside the window can't change and only the window is encoded again.
Decoding concatenates the bytes of token runs up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.common import table

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts up to this many characters are encoded in one go, and token runs up to this many are decoded in one go.
LEAF = 1 << 14
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space runs from this length on are cut out by hand: the pattern's engine backtracks over them and gives up on long ones.
LONG_RUN = re.compile(f"[{_WHITE}]{{1000,}}")
_LETTER_OR_DIGIT = "A-Za-z0-9\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fff\uac00-\ud7a3"
#: Where a piece always ends: before white space that follows something else, and before punctuation after a letter or digit.
SURE_END = re.compile(f"(?<=[^{_WHITE}])(?=[{_WHITE}])|(?<=[{_LETTER_OR_DIGIT}])(?=[!-/:-@\\[-`{{-~\u3001\u3002\uff01\uff0c\uff1f])")


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Codec:
    """Encodes and decodes with one rank file; ``of`` keeps one codec per process."""

    _made: dict[bytes, Codec] = {}

    def __init__(self, ranks: bytes):
        by_token = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines()) if t}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=by_token, special_tokens={})
        size = max(by_token.values()) + 1
        self.lengths = np.zeros(size, np.int64)
        for token, rank in by_token.items():
            self.lengths[rank] = len(token)
        self.names = [str(i) for i in range(size)]

    @classmethod
    def of(cls, ranks: bytes) -> Codec:
        key = hashlib.sha1(ranks).digest()
        if key not in cls._made:
            cls._made[key] = cls(ranks)
        return cls._made[key]

    def encode(self, text: str, leaf: int = LEAF) -> np.ndarray:
        if len(text) <= leaf:
            return self._at_once(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle], leaf), self.encode(text[middle:], leaf))

    def _at_once(self, text: str) -> np.ndarray:
        """Encodes without halving.  A run of white space is one piece, but for its last character if more text follows."""
        parts, at = [], 0
        for run in LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts.append(self.encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()))
            parts.append(np.array(self.encoding._encode_single_piece(text[run.start() : end]), np.uint32))
            at = end
        parts.append(self.encoding.encode_to_numpy(text[at:], disallowed_special=()))
        return np.concatenate(parts)

    def _join(self, text: str, seam: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        start, width = 0, 64
        while seam > width and not start:
            start = max((m.start() for m in SURE_END.finditer(text, seam - width, seam)), default=0)
            width *= 2
        end, width = len(text), 64
        while seam + width < len(text) and end == len(text):
            found = SURE_END.search(text, seam + 1, seam + width)
            end = found.start() if found else end
            width *= 2
        again = self._at_once(text[start:end])
        kept = np.searchsorted(np.cumsum(self.lengths[left]), len(text[:start].encode()), "right") if start else 0
        gone = self._within(right, len(text[seam:end].encode()))
        return np.concatenate([left[:kept], again, right[gone:]])

    def _within(self, ids: np.ndarray, size: int) -> int:
        """How many tokens make up the first ``size`` bytes."""
        return int(np.searchsorted(np.cumsum(self.lengths[ids]), size, "right"))

    def decode(self, ids: np.ndarray, leaf: int = LEAF) -> bytes:
        if len(ids) <= leaf:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle], leaf) + self.decode(ids[middle:], leaf)


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """doc_id and ``ids``, the token ids of each whole text (NULL: none), without special tokens."""
    ranks = read_ranks(ranks_path or default_ranks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(ranks)
        for batch in batches:
            ids = [codec.encode(t.as_py() or "").astype(np.int32) for t in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """doc_id and ``bytes``, the text that each row's token ids stand for (NULL ids: none)."""
    ranks = read_ranks(ranks_path or default_ranks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(ranks)
        for batch in batches:
            texts = [codec.decode(np.asarray(i.as_py() or [], np.int64)) for i in batch.column("ids")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "bytes": pa.array(texts, pa.binary())})

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, bytes binary")


def digest(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encodes and decodes each whole text in one pass and keeps what proves it.

    doc_id, n_tokens, ids_sha256 (decimal ids joined by commas) and decoded_sha256 (the decoded bytes).  A NULL text
    counts as empty; repeated rows give repeated results; other columns are ignored.
    """
    ranks = read_ranks(ranks_path or default_ranks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(ranks)
        for batch in batches:
            sizes, coded, decoded = [], [], []
            for text in batch.column("text"):
                ids = codec.encode(text.as_py() or "")
                sizes.append(len(ids))
                coded.append(hashlib.sha256(",".join([codec.names[i] for i in ids.tolist()]).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64()),
                                   "ids_sha256": coded, "decoded_sha256": decoded})

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def digested_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count and the digests of its ids and of the text decoded from them."""
    return digest(table(spark, tables_dir, "documents"))
