"""Syncmer fingerprints against a plain Python search for syncmers, and what edits and shifts do to their likeness."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fraglens.llm.fingerprints import K, SHORT, SIZE, _syncmers, fingerprint, fingerprints, likeness, printed


def _text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklm", k=pick.randint(2, 9))) for _ in range(words))


@pytest.fixture
def prints(spark):
    def of(*texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return {r.doc_id: r.anchors for r in fingerprints(rows).collect()}
    return of


def test_chosen_runs_have_their_least_part_at_an_edge(spark):
    words = _text(1, 300).split() + ["same"] * 9
    frame = spark.createDataFrame([(words,)], "w array<string>")
    hashes = frame.select(F.transform("w", lambda x: F.xxhash64(x))).first()[0]
    expected = [i for i in range(len(words) - K + 1) if min(hashes[i : i + K]) in (hashes[i], hashes[i + K - 1])]
    got = frame.select(_syncmers(F.col("w"), K, 1).alias("a")).first().a
    assert [a & ((1 << 27) - 1) for a in got] == expected


def test_likeness_follows_the_shared_share(spark):
    base, other = _text(2, 900), _text(3, 900)
    cut = " ".join(base.split()[:600] + other.split()[:300])
    moved = " ".join(other.split()[:200] + base.split())
    pairs = spark.createDataFrame(
        [("same", base, base), ("cut", base, cut), ("moved", base, moved), ("other", base, other), ("empty", "", None),
         ("one empty", base, ""), ("short", "ab", "ab"), ("short cut", "The quick brown fox.", "The quick brown dog.")],
        "name string, one string, two string")
    got = {r.name: r.near for r in pairs.select(
        "name", likeness(fingerprint(F.col("one")), fingerprint(F.col("two"))).alias("near")).collect()}
    assert got["same"] == got["empty"] == got["short"] == 1.0
    assert got["other"] == got["one empty"] == 0.0
    assert abs(got["cut"] - 0.5) < 0.2 and abs(got["moved"] - 900 / 1100) < 0.2 and got["short cut"] > 0.2


def test_odd_texts(prints, spark):
    long_run = "x" * 50_000 + "".join(random.Random(4).choices("abcdef", k=50_000))
    got = prints("", None, " \n\t", " " * (SHORT + 1), "a", "word " * 5_000, long_run, _text(5, 20_000), _text(5, 20_000))
    assert [len(got[i]) for i in range(9)] == [0, 0, 1, 0, 1, 1, SIZE, SIZE, SIZE] and got[7] == got[8]
    frame = spark.createDataFrame([([1, 255],)], "a array<bigint>")
    assert frame.select(printed(F.col("a"))).first()[0] == "0" * 15 + "1" + "0" * 14 + "FF"


def test_no_documents(spark):
    assert fingerprints(spark.createDataFrame([], "doc_id long, text string, anchors int")).collect() == []
