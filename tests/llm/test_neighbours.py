"""Nearest neighbours with hundreds of tied candidates, and with leaves too small for a whole answer."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraglens.llm import neighbours


@pytest.mark.parametrize("values", [(0, 1), (-1, 0, 1, 2)])
def test_ties_go_to_the_smaller_id(spark, values):
    pick = random.Random(len(values))
    vectors = {i: [float(x) for x in pick.choices(values, k=6)] for i in range(700)}
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "vec_id long, embedding array<float>, ids string")
    got = {}
    for r in neighbours.search(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    live = {i: v for i, v in vectors.items() if any(v)}
    for query in (i for i in live if i % 20 == 0):
        scored = sorted((-sum(x * y for x, y in zip(live[query], v)), i) for i, v in live.items() if i != query)
        assert got[query] == [(i, -s) for s, i in scored[:20]]


def test_visits_go_on_until_an_answer_is_whole():
    tree = neighbours.grow(np.random.RandomState(1).rand(400, 3), 2.0, 20)
    held = {int(leaf): 3 for leaf in tree.leaf if leaf >= 0}
    assert len(tree.walk(tree.centres[0][:3], 1, held, 0)) == 1
    assert len(tree.walk(tree.centres[0][:3], 1, held, 10)) == 4


def test_zeros_of_either_sign_are_copies_of_one_vector(spark):
    vectors = {i: [-0.0 if i % 2 else 0.0, 1.0, 2.0] for i in range(60)} | {i: [float(i), 1.0, 0.0] for i in range(60, 70)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.search(frame, F.col("vec_id").isin(3, 50, 65)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in (3, 50, 65):
        scored = sorted((-sum(x * y for x, y in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        assert got[query] == [(i, -s) for s, i in scored[:20]]


def test_leaves_come_in_order_of_their_nearest_branch():
    random_state = np.random.RandomState(2)
    tree = neighbours.grow(random_state.rand(900, 9), 3.0, 40)
    held = {int(leaf): 1 for leaf in tree.leaf if leaf >= 0}
    for query in random_state.rand(20, 9):
        away = [float(((centre - np.append(query, 0.0)) ** 2).sum()) for centre in tree.centres]
        found, open_nodes = [], [(0.0, 0)]
        while open_nodes:
            node = open_nodes.pop(open_nodes.index(min(open_nodes)))[1]
            open_nodes += [(away[child], child) for child in tree.children[node]]
            found += [int(tree.leaf[node])] if not tree.children[node] else []
        assert tree.walk(query, len(held), held, 0) == found
