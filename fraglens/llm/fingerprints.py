"""Document fingerprints from closed syncmers, with Spark's own functions only.

A text is a sequence of words, a short one of characters.  Of its runs of K such letters those are chosen whose least part of S letters,
by hash, is the first or the last of the run.  Whether a run is chosen depends on the run alone, so texts that share a passage share its
anchors, wherever the passage stands.  A fingerprint keeps the SIZE chosen runs with the least hashes, each with the place where
it first occurs.  Two fingerprints are alike as far as their anchors match at one common shift.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters in a run, and in the parts of it that are compared: letters are words, but characters in texts of at most SHORT characters.
K, S = 4, 1
K_SHORT, S_SHORT = 6, 3
SHORT = 200
SIZE = 64
#: Letters by which the shifts of matching anchors may differ.
DRIFT = 64
#: Words that are longer than this on average are cut into pieces, as in texts without spaces.
LONG_WORD = 16
_PLACE_BITS = 27
_LAST_PLACE = (1 << _PLACE_BITS) - 1


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, not anew wherever it stands in an inner function."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _anchor(key: Column, place: Column) -> Column:
    """Hash and place in one number that sorts by hash first."""
    return F.shiftleft(F.shiftrightunsigned(key, _PLACE_BITS + 1), _PLACE_BITS) + F.least(place.cast("long"), F.lit(_LAST_PLACE))


def _hash_of(anchor: Column) -> Column:
    return F.shiftright(anchor, _PLACE_BITS)


def _place_of(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit(_LAST_PLACE))


def _letters(text: Column) -> Column:
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    pieces = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]{1,8}"), F.lit(0))
    words = _bind(words, lambda w: F.when(F.octet_length(text) > (LONG_WORD + 1) * F.greatest(F.size(w), F.lit(1)), pieces).otherwise(w))
    return F.when(F.char_length(text) <= SHORT, F.split(text, "")).otherwise(words)


def _syncmers(letters: Column, k: int, s: int) -> Column:
    """The anchors of all closed syncmers of an array of k letters or more."""
    parts = k - s + 1

    def chosen(h: Column) -> Column:
        part = lambda i, j: F.get(h, i + j)
        at_edge = lambda i: F.least(part(i, 0), part(i, parts - 1)) <= F.least(*[part(i, j) for j in range(1, parts - 1)])
        starts = F.filter(F.sequence(F.lit(0), F.size(h) - parts), at_edge)
        return F.transform(starts, lambda i: _anchor(F.xxhash64(*[part(i, j) for j in range(parts)]), i))

    hashes = F.transform(letters, lambda x: F.xxhash64(x))
    if s == 1:
        return _bind(hashes, chosen)
    runs = lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - s), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(s)]))
    return _bind(hashes, lambda h: _bind(runs(h), chosen))


def fingerprint(text: Column) -> Column:
    """A text's anchors in order of their hashes, as an array of numbers.

    A text shorter than a run has one anchor, the whole text.  An empty one, NULL included, or a long one without words
    has none.
    """
    def anchors(letters: Column) -> Column:
        short = F.char_length(text) <= SHORT
        return (
            F.when(short & (F.size(letters) >= K_SHORT), _syncmers(letters, K_SHORT, S_SHORT))
            .when(~short & (F.size(letters) >= K), _syncmers(letters, K, S))
            .when((F.size(letters) > 0) & (text != ""), F.array(_anchor(F.xxhash64(text), F.lit(0))))
            .otherwise(F.array().cast("array<bigint>"))
        )

    def firsts(found: Column) -> Column:
        again = lambda a, i: (i > 0) & (_hash_of(F.get(found, i - 1)) == _hash_of(a))
        return F.slice(F.filter(found, lambda a, i: ~again(a, i)), 1, SIZE)

    return F.coalesce(_bind(_letters(text), lambda x: _bind(F.sort_array(anchors(x)), firsts)), F.array().cast("array<bigint>"))


def printed(anchors: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits per anchor."""
    return F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a), 16, "0")), "")


def likeness(one: Column, two: Column) -> Column:
    """From 0 to 1: of the SIZE least hashes of both fingerprints together, the share that both have at one common shift.

    The common shift is the middle one of the shared anchors' shifts; shifts may differ from it by DRIFT letters.  Two texts without words
    are alike, and a NULL fingerprint is like none.
    """
    hashes = lambda anchors: F.transform(anchors, _hash_of)
    every = F.slice(F.sort_array(F.array_union(hashes(one), hashes(two))), 1, SIZE)

    def compare(shared: Column) -> Column:
        places = lambda anchors: F.transform(F.filter(anchors, lambda a: F.array_contains(shared, _hash_of(a))), _place_of)
        return _bind(F.zip_with(places(one), places(two), lambda a, b: a - b), lambda shifts: _bind(
            F.get(F.sort_array(shifts), F.floor(F.size(shifts) / 2).cast("int")),
            lambda middle: F.size(F.filter(shifts, lambda s: F.abs(s - middle) <= DRIFT))))

    matched = _bind(every, lambda u: _bind(F.array_intersect(F.array_intersect(hashes(one), hashes(two)), u), compare) / F.size(u))
    return F.when((F.size(one) == 0) & (F.size(two) == 0), 1.0).otherwise(F.coalesce(matched, F.lit(0.0)))


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars (code points) and anchors of every document's whole text; repeated rows give repeated results."""
    return docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
                       fingerprint(F.col("text")).alias("anchors"))
