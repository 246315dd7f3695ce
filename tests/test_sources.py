"""Seed reading, schema conforming, the legacy layout, stored partitions and the universe file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.sources import seeds, sinks


def test_read_typed_csv_and_conform(spark):
    folder = tempfile.mkdtemp(prefix="fraglens-seed-")
    path = os.path.join(folder, "seed.csv")
    with open(path, "w") as fh:  # made-up seed rows for the test
        fh.write("package_name,downloads_90d,first_release_date\nalpha,12,2024-01-02\nbeta,,\n")
    schema = "package_name string, downloads_90d long, first_release_date date"
    df = seeds.read_typed_csv(spark, path, schema)
    rows = {r.package_name: r for r in df.collect()}
    assert rows["alpha"].downloads_90d == 12 and rows["beta"].downloads_90d is None
    assert "ingested_at" in df.columns
    target = T.StructType([
        T.StructField("package_name", T.StringType()), T.StructField("downloads_90d", T.LongType()),
        T.StructField("share", T.DoubleType()), T.StructField("stars", T.LongType()),
    ])
    raw = spark.createDataFrame([("a", "7", float("nan")), ("b", "x", 0.5)], "package_name string, downloads_90d string, share double")
    out = seeds.conform_schema(raw, target, zero_fill=["stars"]).orderBy("package_name").collect()
    assert out[0] == ("a", 7, None, 0) and out[1] == ("b", None, 0.5, 0)


def test_upgrade_legacy_columns(spark):
    commits = spark.createDataFrame([("https://github.com/o/r", 5)], "repo_url string, commits_last_365d long")
    contrib = spark.createDataFrame([("https://github.com/o/r", 0.5, 4)],
                                    "repo_url string, top_contributor_share_365d double, contributors_last_365d long")
    c, k = seeds.upgrade_legacy_columns(commits, contrib)
    row = c.collect()[0]
    assert (row.top_contributor_share_365d, row.unique_contributors_last_365d) == (0.5, 4)
    assert set(k.columns) == {"repo_url", "top_contributor_share_all_time", "contributors_all_time"}


def test_snapshot_write_replaces_only_its_week(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="fraglens-marts-"), "scores")
    schema = "snapshot_week date, ecosystem string, package_name string, risk_score double"
    w1, w2 = dt.date(2026, 4, 13), dt.date(2026, 4, 20)
    sinks.write_snapshot(spark.createDataFrame([(w1, "npm", "a", 1.0)], schema), path, ["ecosystem", "package_name"])
    sinks.write_snapshot(spark.createDataFrame([(w2, "npm", "a", 2.0)], schema), path, ["ecosystem", "package_name"])
    sinks.write_snapshot(spark.createDataFrame([(w2, "npm", "b", 3.0)], schema), path, ["ecosystem", "package_name"])
    stored = sinks.read_snapshots(spark, path, spark.createDataFrame([], schema).schema)
    got = sorted((r.snapshot_week, r.package_name) for r in stored.collect())
    assert got == [(w1, "a"), (w2, "b")]


def test_write_universe_omits_unknown_counts(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="fraglens-universe-"), "universe")
    df = spark.createDataFrame([("npm", 1, "a", 5, "fresh"), ("npm", 2, "b", None, "fresh")],
                               "ecosystem string, position int, name string, dependent_count long, source string")
    sinks.write_universe(df, path, dt.datetime(2026, 4, 20))
    lines = spark.read.text(path).collect()
    assert len(lines) == 2 and not any("null" in r.value for r in lines)
    assert spark.read.json(path).where(F.col("ecosystem") == "npm").count() == 2
