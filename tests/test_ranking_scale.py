"""Row numbers and medians stay exact when a sort spreads over many partitions and every branch is planned anew."""

from __future__ import annotations

from pyspark.sql import functions as F

from fraglens.operators.activity import exact_median
from fraglens.operators.ranking import global_row_number

ROWS = 3_000_000


def test_rows_and_medians_survive_large_sorts(spark):
    # two thirds of all rows belong to one group; the spare column takes no part in the order
    df = spark.range(ROWS, numPartitions=16).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), F.col("id") % 5)).alias("g"),
        (F.xxhash64("id") % 1_000_003).cast("double").alias("v"), "id", F.sha1(F.col("id").cast("string")).alias("spare"),
    )
    numbered = global_row_number(df, [F.col("v").asc(), F.col("id").asc()], "n").agg(
        F.count("*"), F.countDistinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(numbered) == (ROWS, ROWS, 1, ROWS)

    exact = {r.g: r.m for r in df.groupBy("g").agg(F.percentile("v", F.lit(0.5)).alias("m")).collect()}
    got = {r[0]: r[1] for r in exact_median(df, ["g"], "v", "m").select("g", "m").collect()}
    assert got == exact
