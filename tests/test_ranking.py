"""Distributed row numbers and running counts against brute-force counts on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fraglens.operators.activity import exact_median
from fraglens.operators.ranking import count_below_within, global_row_number, row_number_within


def _rows():
    rng = random.Random(7)
    groups = ["a", "b", "c", None]
    # group "a" is hot: about half of all rows, with repeated values
    rows = []
    for i in range(400):
        g = "a" if i % 2 == 0 else groups[rng.randrange(4)]
        rows.append((g, rng.randrange(40), i))
    return rows


def test_row_number_within_matches_sorted_positions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    got = {r.id: r.n for r in row_number_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "n").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: pos for pos, r in enumerate(members, start=1)})
    assert got == expected


def test_global_row_number_is_a_permutation_in_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(5)
    got = sorted((r.n, r.v, r.id) for r in global_row_number(df, [F.col("v").asc(), F.col("id").asc()], "n").collect())
    assert [n for n, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(v, i) for _, v, i in got] == sorted((r[1], r[2]) for r in rows)


@pytest.mark.parametrize("many_groups", [False, True])
def test_count_below_within(spark, many_groups):
    rows = _rows()
    counts = {}
    for g, v, _ in rows:
        counts[(g, v)] = counts.get((g, v), 0) + 1
    df = spark.createDataFrame([(g, v, c) for (g, v), c in counts.items()], "g string, v int, c long").repartition(6)
    got = {(r.g, r.v): (r._below, r._n) for r in count_below_within(df, ["g"], "v", "c", many_groups).collect()}
    for (g, v), _ in counts.items():
        below = sum(c for (g2, v2), c in counts.items() if g2 == g and v2 < v)
        n = sum(c for (g2, _), c in counts.items() if g2 == g)
        assert got[(g, v)] == (below, n)


def test_exact_median_on_a_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame([(g, float(v)) for g, v, _ in rows], "g string, v double").repartition(4)
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(float(r[1]) for r in rows if r[0] == g)
        n = len(vals)
        expected = (vals[(n - 1) // 2] + vals[n // 2]) / 2.0
        assert got[g] == pytest.approx(expected)


def test_ranking_reads_its_input_once(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.createDataFrame([(g, float(v)) for g, v, _ in _rows()], "g string, v double").write.parquet(source)
    df = spark.read.parquet(source)
    counted = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    for ranked in (
        exact_median(df, ["g"], "v", "m"),
        count_below_within(counted, ["g"], "v", "c"),
        row_number_within(counted, ["g"], [F.col("v").asc()], "n"),
    ):
        assert not [f for f in ranked.inputFiles() if source in f]
