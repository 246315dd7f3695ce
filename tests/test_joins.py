"""Joins on values that very many rows share (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fraglens.operators import impact
from fraglens.operators.joins import repeated_meetings


def test_repeated_meetings_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    sides = [{i: {min(int(rng.paretovariate(0.7)), 30) for _ in range(rng.randint(1, 8))} for i in range(n)} for n in (60, 90)]
    items, partners = (
        spark.createDataFrame([(i, v) for i, values in side.items() for v in values], f"{name} int, value int")
        for side, name in zip(sides, ("item", "partner")))
    expected = {i: sum(max(0, len(mine & other) - 1) for other in sides[1].values()) for i, mine in sides[0].items()}
    got = repeated_meetings(items, partners, ["item"], ["partner"], ["value"]).collect()
    assert {r.item: r.repeats for r in got} == {i: n for i, n in expected.items() if n}


def test_popular_packages_are_not_paired_with_all_their_advisories(spark):
    """Two packages with 30,000 dependents and 30,000 advisories each: pairs would be 900,000,000 rows."""
    n = 30_000
    both = F.explode(F.array(F.lit("a"), F.lit("b")))
    links = spark.range(n).select(F.lit("npm").alias("ecosystem"), both.alias("package_name"), F.concat(F.lit("X-"), "id").alias("advisory_id"))
    details = spark.range(n).select(F.concat(F.lit("X-"), "id").alias("advisory_id"), F.lit("high").alias("severity"),
                                    F.lit(dt.datetime(2026, 1, 1)).alias("published_at"))
    edges = spark.range(n).select(
        F.lit(dt.datetime(2026, 4, 19)).alias("snapshot_at"), F.lit("NPM").alias("system"), both.alias("name"),
        F.concat(F.lit("d"), "id").alias("dependent_name")).withColumn("minimum_depth", F.when(F.col("name") == "a", 1).otherwise(2))
    edges = edges.unionByName(edges.where("dependent_name = 'd0'").withColumn("minimum_depth", F.lit(1)))
    reach = impact.advisory_reach(links, details, edges).groupBy("affected_packages", "direct_dependents").count().collect()
    assert [tuple(r) for r in reach] == [(2, n, n)]
    scores = spark.createDataFrame([], "ecosystem string, package_name string, flagged boolean, risk_score double")
    exposure = impact.dependent_exposure(edges, links, details, scores)
    exposure = exposure.groupBy("advisories", "indirect_advisories", "worst_severity").count().collect()
    assert [tuple(r) for r in exposure] == [(n, 0, "HIGH", n)]
