"""Jobs over several weeks, each of which builds on what the one before stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.config import DEFAULT_CONFIG, ScoringConfig
from fraglens.operators import checks, health, tiers, universe
from fraglens.plans.storage import RunStore
from fraglens.sources import payloads, sinks
from fraglens.sources.tables import Tables

LISTS = "ecosystem string, position int, name string, dependent_count long, overlap double, refreshed_on date"
SERVED = "snapshot_week date, blocking_sources long, failed_checks long, small_ecosystems long, published boolean, served_week date, served_flagged long"


def _dates(df: DataFrame, column) -> list[dt.date]:
    """The distinct dates of a column with one value per snapshot or week."""
    return sorted(r[0] for r in df.select(column).distinct().collect())


def universe_runs(edges: DataFrame, landed: DataFrame, folder: str, n: int, threshold: float) -> DataFrame:
    """Refresh the tracked lists once per snapshot day; each refresh is judged against the list stored by the one before.

    The first one is judged against the landed list.  Every refresh's lists are stored in ``folder`` as a version of their
    own, by snapshot day.  All fresh rankings come from one pass over the edges.
    """
    spark = edges.sparkSession
    day = F.to_date("snapshot_at").alias("refreshed_on")
    ranked = universe.top_dependents(universe.with_ecosystem(edges).withColumn("refreshed_on", day), ["refreshed_on", "ecosystem"], n)
    ranked = RunStore(spark).materialize(ranked, "ranked")
    latest = payloads.latest_fetch_per_target(landed.where(F.col("source_name") == "universe_list"))
    npm, pypi = (universe.universe_list_read(latest, e, n) for e in universe.ECOSYSTEM_SYSTEMS)
    previous = npm.unionByName(pypi).withColumn("refreshed_on", F.lit(None).cast("date"))
    for snapshot in _dates(edges, day):
        path = f"{folder}/snapshot_day={snapshot}"
        fresh = ranked.where(F.col("refreshed_on") == snapshot)
        universe.refresh_lists(previous, fresh, threshold).write.parquet(path)
        previous = spark.read.schema(LISTS).parquet(path)
    return spark.read.schema(f"{LISTS}, snapshot_day date").parquet(folder).select(
        "snapshot_day", "ecosystem", "position", "name", "dependent_count", "overlap", "refreshed_on")


def publication_replay(scores: DataFrame, log: DataFrame, folder: str, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the stored weeks, oldest first, through the gate.

    The published scores in ``folder`` are replaced only by a week without a failure; every failure of the others is
    recorded there.  Returns one row per week: its failures, and which week's scores are served after it was tried.
    """
    spark, rows, served = scores.sparkSession, [], (None, 0)
    scores = RunStore(spark).materialize(scores.dropDuplicates(["snapshot_week", "ecosystem", "package_name"]), "scores")
    for week in _dates(scores, "snapshot_week"):
        scored = scores.where(F.col("snapshot_week") == week)
        latest = health.latest_source_status(health.health_log_read(log, week))
        blocking = health.blocking_sources(health.expected_source_status(latest, cfg.expected_sources), latest, cfg.critical_sources)
        cohorts = checks.min_cohort_check(scored, cfg.required_ecosystems, cfg.min_cohort).select(
            F.lit("cohort").alias("table_name"), F.col("ecosystem").alias("check_name"), "violations")
        failures = checks.publish_gate([checks.score_invariant_checks(scored), cohorts], {}, blocking, cfg.mode).select(
            F.lit(week).alias("snapshot_week"), "failure", "violations")
        failures = RunStore(spark).materialize(failures, "failures")
        kinds = {r.kind: r["count"] for r in failures.groupBy(F.split_part("failure", F.lit(":"), F.lit(1)).alias("kind")).count().collect()}
        if kinds:
            sinks.write_snapshot(failures, f"{folder}/failures", ["failure"])
        else:
            scored.write.mode("overwrite").parquet(f"{folder}/scores")
            served = (week, spark.read.schema(scores.schema).parquet(f"{folder}/scores").where("flagged").count())
        rows.append((week, *(kinds.get(k, 0) for k in ("blocking", "package_scores", "cohort")), not kinds, *served))
    return spark.createDataFrame(rows, SERVED)


def tier_history(scores: DataFrame, folder: str) -> DataFrame:
    """Store each package's severity tiers as stretches of weeks and return the stored table."""
    stretches = tiers.tier_stretches(scores)
    stretches.repartitionByRange("ecosystem", "package_name").sortWithinPartitions("ecosystem", "package_name", "from_week").write.parquet(folder)
    return scores.sparkSession.read.schema(stretches.schema).parquet(folder)


def stored_tables(spark: SparkSession, tables_dir: str) -> tuple[Tables, str]:
    """The landed tables, and a new folder for what a job over them stores."""
    return Tables(spark, tables_dir), RunStore(spark).folder
