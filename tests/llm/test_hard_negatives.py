"""Hard negatives against a comparison of all rows, with ties, copies and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraglens.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, page string"


def _brute(rows, anchors, scale):
    """(anchor, positive, rank, negative, scores) of plain Python lists."""
    rows = {i: ([math.floor(scale * x) for x in v], label) for i, v, label in rows}
    out = set()
    for a in anchors:
        if a not in rows:
            continue
        scored = sorted((-sum(x * y for x, y in zip(rows[a][0], v)), i, label) for i, (v, label) in rows.items())
        same = [(-s, i) for s, i, label in scored if label == rows[a][1] and i != a][:5]
        for top, positive in same:
            near = [(-s, i) for s, i, label in scored if label != rows[a][1] and 80 * top <= 100 * -s <= 100 * top][:5]
            out |= {(a, positive, n, i, top, s) for n, (s, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("values, scale", [((-1, 0, 1), 1), ((-0.9, -0.4, 0.1, 0.3, 0.7), 256), ((-3e6, 1e6, 4e6), 100)])
def test_equals_a_comparison_of_all_rows(spark, monkeypatch, values, scale):
    for name, value in {"SAMPLE": 60, "PAGE": 40, "BLOCK": 32, "LEAF": 4, "FAN": 2}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    pick = random.Random(len(values))
    rows = [(i, [float(x) for x in pick.choices(values, k=5)], pick.randrange(3)) for i in range(400)]
    rows += [(i, [1.0, 1.0, 0.5, 0.0, 0.0], i % 2) for i in range(400, 500)]  # one vector, very often
    frame = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS)
    got = {tuple(r) for r in hard_negatives.mine(frame, F.col("vec_id") % 20 == 0, scale).collect()}
    assert got == _brute(rows, range(0, 500, 20), scale) and got


def test_rows_that_take_no_part(spark):
    one = [1.0, 0.0]
    rows = [(0, one, 1), (1, one, 1), (1, one, 1), (2, [0.95, 0.0], 2), (3, None, 2), (4, [None, 1.0], 2), (5, [math.nan, 1.0], 2),
            (6, [math.inf, 1.0], 2), (7, one, None), (None, one, 2), (8, [1.0], 2), (9, [0.5, 0.0], 2), (10, [], 2)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS)
    got = [tuple(r) for r in hard_negatives.mine(frame, F.col("vec_id") == 0, 10).collect()]
    assert got == [(0, 1, 1, 2, 100, 90)]


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert hard_negatives.mine(empty, F.lit(True)).collect() == []
    assert hard_negatives.mine(spark.createDataFrame([(1, [1.0], 1, "x")], COLUMNS), F.lit(False)).collect() == []


@pytest.mark.parametrize("kind", ["float64", "int64"])
def test_search_keeps_rows_on_the_limits_of_a_range(kind):
    pick = random.Random(3)
    vectors = np.array([[pick.randrange(-3, 4) for _ in range(4)] for _ in range(700)], kind)
    ids, labels = np.arange(700), np.array([i % 3 for i in range(700)])
    tree, queries = hard_negatives.Tree(ids, labels, vectors), vectors[:30]
    for same in (True, False):
        wanted = [(i % 3, same, -2, i % 9, -2 if i % 2 else -(1 << 62)) for i in range(30)]
        for query, (label, _, low, high, _), found in zip(queries, wanted, tree.search(queries, wanted, 5)):
            scored = sorted((-int(v @ query), i) for i, v in enumerate(vectors) if (i % 3 == label) == same and low <= v @ query <= high)
            assert found == [(-s, i) for s, i in scored[:5]]
