"""Connected components of a table of links, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.llm.common import store


def components(links: DataFrame) -> DataFrame:
    """Of links (a, b): one row (node, root) for each linked node but the roots, root being its component's least node.

    Each round first ties every larger neighbour of a node to the node's least neighbour, then does the same for the
    smaller neighbours; components flatten into stars in a number of rounds that grows with the logarithm of their
    size.  Rounds end when the links no longer change.
    """
    kept = store(links.sparkSession)
    edges = kept.materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    mark, i = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark, i = now, i + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = kept.materialize(
            both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), f"large-{i}")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = kept.materialize(small.select("e.*").where("u <> v").distinct(), f"edges-{i}")
