"""Rescoring after retried fetches, and joins with hot keys, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fraglens.config import DEFAULT_CONFIG
from fraglens.operators import joins, recovery
from fraglens.plans import run
from fraglens.plans.weekly import WeeklyJob
from fraglens.sources.tables import SIGNAL_SCHEMAS, TABLE_SCHEMAS
from tests.conftest import data_dir

T = dt.date(2026, 4, 20)
AT = [dt.datetime(2026, 4, 19, h) for h in range(5)]


def test_a_retried_target_counts_as_its_best_retry(spark):
    schema = TABLE_SCHEMAS["ingest_outcomes"]
    first = [("osv", "a", False, False, True, False, AT[0]), ("osv", "a", True, False, False, True, AT[1]),
             ("osv", "b", True, True, False, False, AT[0]), ("osv", "b", True, True, False, False, AT[0])]
    again = [("osv", "a", False, False, True, True, AT[2]), ("osv", "a", True, True, False, True, AT[3]),
             ("osv", "new", None, None, True, None, AT[4])]
    merged = recovery.merge_retries(spark.createDataFrame(first, schema), spark.createDataFrame(again, schema))
    got = sorted(tuple(r) for r in merged.select(*schema.names).collect())
    assert got == [("osv", "a", True, True, False, True, AT[3]), first[2], first[3], ("osv", "new", False, False, True, False, AT[4])]


def test_recovered_sources_lift_confidence_tier_and_flag(spark):
    scores = spark.createDataFrame(
        [("npm", n, 90.0, 50.0, 45.0, 95.0, 3, 2) for n in ("sure", "sure", "young", "absent")],
        "ecosystem string, package_name string, importance_score double, fragility_score double, risk_score double, "
        "importance_percentile_within_eligible double, signals_above_threshold int, non_paired_signals_above_threshold int")
    packages = spark.createDataFrame(
        [("npm", "sure", "high", False), ("npm", "young", "high", True)],
        "ecosystem string, package_name string, mapping_bucket string, is_reduced_confidence_age boolean")
    broken, healthy = (
        spark.createDataFrame([(n, n)], "unhealthy_sources long, critical_unhealthy_sources long") for n in (1, 0))
    decisions = [*(f"first_{c}" for c in recovery.DECISIONS), *recovery.DECISIONS, "changed"]

    def graded(before, after):
        rows = recovery.regrade(scores, packages, before, after, DEFAULT_CONFIG).select("package_name", *decisions).collect()
        assert len(rows) == 3
        return {r.package_name: tuple(r)[1:] for r in rows}

    low = ("low", "Unrated", False)
    assert graded(broken, healthy) == {
        "sure": (*low, "high", "High", True, True), "young": (*low, "medium", "High", True, True), "absent": (*low, *low, False)}
    assert not any(r[-1] for r in graded(healthy, healthy).values())


def test_recovered_week_replaces_the_stored_partitions(spark):
    tables = data_dir("odd")
    got = run.recovered_week_rescore(spark, tables)
    stored = WeeklyJob(spark, tables).t.stored_scores.where(F.col("snapshot_week") == T)
    assert got.count() == stored.select("ecosystem", "package_name").distinct().count() > 0
    marts = f"{run.output_root(spark, tables)}/marts"
    scores = spark.read.parquet(f"{marts}/package_scores").where(F.col("snapshot_week") == T)
    assert scores.select("ecosystem", "package_name", "flagged").exceptAll(got.select("ecosystem", "package_name", "flagged")).isEmpty()
    assert spark.read.parquet(f"{marts}/source_health").where(F.col("snapshot_week") == T).count() == 10


def test_signal_tables_are_stored_in_their_declared_columns(spark, tmp_path):
    job = WeeklyJob(spark, data_dir("odd"))
    run.store_signal_tables(job, str(tmp_path))
    for name, schema in SIGNAL_SCHEMAS.items():
        stored = spark.read.parquet(f"{tmp_path}/signals/{name}")
        assert stored.columns == [*schema.names, "snapshot_week"] and stored.count() > 0
        assert all(stored.schema[f.name].dataType == f.dataType for f in schema.fields)
    commits = spark.read.parquet(f"{tmp_path}/signals/github_commits").drop("snapshot_week")
    assert commits.exceptAll(job.commit_activity).isEmpty()


def test_shared_values_and_missing_repositories_join_like_others(spark):
    df = spark.range(2000).select(
        F.lit("npm").alias("ecosystem"), F.concat(F.lit("p"), "id").alias("package_name"),
        F.when(F.col("id") % 10 == 1, F.lit(None)).when(F.col("id") % 10 > 1, F.lit(0.0)).otherwise(F.col("id") * 1.0).alias("v"),
        F.when(F.col("id") % 2 == 0, F.concat(F.lit("https://github.com/o/"), "id")).alias("repository_url"))
    lookup = df.where("v is not null").groupBy("ecosystem", "v").agg(F.count("*").alias("ties")).withColumn("p", F.col("v") + 1)
    got = joins.join_shared_values(df, lookup, "ecosystem", "v", "p", "ties", F.col("package_name"), hot_rows=1000)
    assert got.count() == 2000 and got.where("not (p <=> v + 1)").isEmpty()
    stars = df.where("repository_url is not null").select("repository_url", F.lit(1).alias("stars")).limit(900)
    got = joins.join_repositories(df, stars)
    assert got.count() == 2000 and got.where("stars = 1").count() == 900 and set(got.columns) == {*df.columns, "stars"}
