"""Word and n-gram hashes of whole Arrow text columns.

Everything works on the column's byte buffer with numpy, a few megabytes at a time: no Python string is made per
word.  Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SPACE = [32, *range(9, 14)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


#: Bytes that belong to a word: all but ASCII white space, or letters only (with all bytes of non-ASCII characters).
NON_SPACE = ~np.isin(np.arange(256), _SPACE)
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
NON_NEWLINE = np.arange(256) != 10
_EXACT = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` of a batch; row i of them holds ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, most_bytes: int = 1 << 19) -> Iterator[Slice]:
    """Cuts a text column into runs of whole rows of about ``most_bytes``; NULL reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        last = min(last, len(column))
        yield Slice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    pa.default_memory_pool().release_unused()  # idle workers would keep what the batch took


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    back = pow(_BASE, -1, 1 << 64)
    one = np.ones(1, _U)
    return tuple(np.concatenate([one, np.cumprod(np.full(size, b, _U))]) for b in (_BASE, back))


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums a per-byte array over each row."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def words(part: Slice, kind: np.ndarray = NON_SPACE, fold: bool = False) -> Words:
    """The maximal runs of bytes of one ``kind`` within each row; ``fold`` hashes A-Z as a-z."""
    data, offsets = part.data, part.offsets
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, _U))
    inside = kind[data]
    before = np.concatenate([[False], inside[:-1]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.concatenate([inside[1:], [False]])
    after[offsets[1:] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = _powers(1 << max(19, int(len(data)).bit_length()))
    total = np.concatenate([np.zeros(1, _U), np.cumsum((_FOLDED if fold else _EXACT)[data] * up[: len(data)])])
    return Words(start, end, np.searchsorted(offsets, start, "right") - 1, mix((total[end] - total[start]) * down[start]))


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words within a row, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, _U), np.empty(0, np.int64)
    out = np.full(n, size, _U)
    for i in range(size):
        out = out * _U(_BASE) + hashes[i : i + n]
    first = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return mix(out[first]), first


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = np.unique(twice)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys
