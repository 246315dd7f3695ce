"""Running the weekly job: store marts, check them, gate and publish.

Outputs go to ``output_root``: the ``fraglens.output.dir`` setting of the
session if present, else a folder inside the cluster's shared checkpoint
folder.  Each input folder gets its own sub-folder, so two data sets never
overwrite each other's weeks.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.config import DEFAULT_CONFIG, ScoringConfig
from fraglens.operators import checks, health, recovery, scoring
from fraglens.plans.export_contracts import CONTRACTS, check_document
from fraglens.plans.storage import shared_folder
from fraglens.plans.weekly import WeeklyJob
from fraglens.sources import payloads, seeds, sinks
from fraglens.sources.tables import SIGNAL_SCHEMAS

KEY = ["ecosystem", "package_name"]

# Mart name -> clustering key of its stored partitions.
STORED_MARTS = {
    "registry": KEY,
    "repo_signal_rollup": ["repo_url"],
    "source_health": ["source_name"],
    "packages_current": KEY,
    "package_scores": KEY,
    "package_evidence": [*KEY, "signal_name"],
    "weekly_findings": ["finding_rank"],
    "coverage_summary": ["ecosystem"],
}


def output_root(spark: SparkSession, tables_dir: str) -> str:
    base = spark.conf.get("fraglens.output.dir", None) or f"{shared_folder(spark)}/fraglens-output"
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}"


def _mart_frames(job: WeeklyJob) -> dict[str, DataFrame]:
    week = F.lit(job.cfg.snapshot_week).cast("date").alias("snapshot_week")
    return {
        "registry": job.registry.select(week, "*"),
        "repo_signal_rollup": job.rollup.select(week, "*"),
        "source_health": job.source_health,
        "packages_current": job.packages,
        "package_scores": job.scores,
        "package_evidence": job.evidence,
        "weekly_findings": job.findings,
        "coverage_summary": job.coverage,
    }


def store_marts(job: WeeklyJob, root: str, area: str = "marts") -> DataFrame:
    """Write each mart as its week's partition of ``area`` (replacing only that week); report rows per stored week."""
    spark = job.spark
    frames = _mart_frames(job)
    for name, df in frames.items():
        sinks.write_snapshot(df, f"{root}/{area}/{name}", STORED_MARTS[name])
    reports = [
        sinks.read_snapshots(spark, f"{root}/{area}/{name}", frames[name].schema)
        .groupBy("snapshot_week")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "snapshot_week", F.col("rows").cast("long"))
        for name in STORED_MARTS
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def store_payload_audit(job: WeeklyJob, root: str) -> None:
    """Store the week's malformed payloads with their fetch ids, and the fetch counts per source and status."""
    week = F.lit(job.cfg.snapshot_week).alias("snapshot_week")
    landed = job.t.landed_payloads
    malformed = payloads.malformed_payloads(landed).select(week, "*")
    sinks.write_snapshot(malformed, f"{root}/quarantine/payloads", ["source_name", "fetch_id"])
    counts = payloads.audit_counts(payloads.landed_payload_audit(landed)).select(week, "*")
    sinks.write_snapshot(counts, f"{root}/marts/payload_audit", ["source_name", "status"])


def store_signal_tables(job: WeeklyJob, root: str) -> None:
    """Store the week's signals of each repository source as a table of its own, in its declared columns."""
    signals = {
        "github_commits": job.commit_activity, "github_contributors": job.contributor_concentration,
        "github_releases": job.release_cadence, "github_issues": job.issue_responsiveness,
    }
    for name, df in signals.items():
        typed = seeds.conform_schema(df, SIGNAL_SCHEMAS[name])
        week = F.lit(job.cfg.snapshot_week).alias("snapshot_week")
        sinks.write_snapshot(typed.select(week, "*"), f"{root}/signals/{name}", ["repo_url"])


def published_datasets(job: WeeklyJob) -> dict[str, DataFrame]:
    return {
        "leaderboard": job.leaderboard.orderBy("ecosystem", "rank_within_ecosystem"),
        "package_details": job.details,
        "weekly_summary": job.summary,
        "coverage": job.coverage,
        "snapshot_metadata": job.metadata,
        "source_health": job.source_health,
    }


def export_bundle(job: WeeklyJob, root: str) -> DataFrame:
    """Write the published JSON documents when the publish gate has no failures."""
    spark = job.spark
    failures = job.gate.count()
    if failures:
        return job.gate.select(F.lit("blocked").alias("status"), "failure", "violations")
    written = sinks.write_json_bundle(published_datasets(job), f"{root}/bundle/{job.cfg.snapshot_week}")
    return spark.createDataFrame(
        [(name, folder) for name, folder in written], "dataset string, path string"
    ).select(F.lit("published").alias("status"), "dataset", "path")


def record_verdict(job: WeeklyJob, root: str) -> bool:
    """Store every failure of the week's gate, or one row without a failure; True if the week may be published."""
    week, failures = job.cfg.snapshot_week, job.gate.count()
    verdict = job.gate.select(F.lit(week).alias("snapshot_week"), F.lit(False).alias("published"), "failure", "violations")
    if not failures:
        verdict = job.spark.createDataFrame([(week, True, None, None)], verdict.schema)
    sinks.write_snapshot(verdict, f"{root}/gate", ["failure"])
    return not failures


def require_known_states(job: WeeklyJob, root: str) -> None:
    """Compare the week with the packages listed by hand the week before; store the comparison, then fail on any difference."""
    listed = job.t.stored_packages.where(
        (F.col("snapshot_week") == job.cfg.snapshot_week - dt.timedelta(days=7)) & F.col("expected_state").isNotNull())
    compared = job.store.materialize(checks.known_state_check(listed, job.scores, job.packages), "known_states")
    week = F.lit(job.cfg.snapshot_week).alias("snapshot_week")
    sinks.write_snapshot(compared.select(week, "*"), f"{root}/known_states", KEY)
    checks.fail_on_disagreement(compared)


def run_week(job: WeeklyJob, root: str) -> DataFrame:
    """Check and gate a week, then store it: the published marts change only if nothing failed.

    A blocked week's marts go to a separate area, where they can be looked into; the marts and the bundle that the last
    good week left are kept.  A fixture-mode run also fails if a package listed by hand isn't in its expected state.
    Returns one row per mart stored for the week: its area (marts or blocked), name and rows.
    """
    week = job.cfg.snapshot_week
    store_payload_audit(job, root)
    store_signal_tables(job, root)
    if job.cfg.mode == "fixture":
        require_known_states(job, root)
    area = "marts" if record_verdict(job, root) else "blocked"
    stored = store_marts(job, root, area).where(F.col("snapshot_week") == week)
    if area == "marts":
        sinks.write_universe(job.universe, f"{root}/universe", dt.datetime.combine(week, dt.time()))
    export_bundle(job, root)
    return stored.select(F.lit(area).alias("area"), "table_name", "snapshot_week", "rows")


def weekly_scoring_run(spark: SparkSession, tables_dir: str, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole weekly job over one folder of landed tables: stage, score, check, gate, store and publish."""
    return run_week(WeeklyJob(spark, tables_dir, cfg), output_root(spark, tables_dir))


def snapshot_partition_write(spark: SparkSession, tables_dir: str, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store this week's marts as partitions and report the rows per stored week of each mart."""
    job = WeeklyJob(spark, tables_dir, cfg)
    return store_marts(job, output_root(spark, tables_dir))


def public_bundle_export(spark: SparkSession, tables_dir: str, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Export the published documents after the gate; lists the datasets written or the failures."""
    job = WeeklyJob(spark, tables_dir, cfg)
    return export_bundle(job, output_root(spark, tables_dir))


def snapshot_backfill(spark: SparkSession, tables_dir: str, weeks: int = 3,
                      cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rescore the last ``weeks`` weeks under the current methodology and store each as its own partition.

    Ages and event windows end at each week, and source health lowers no
    confidence, since past fetch outcomes say nothing about landed history.
    Event tables are read once, whatever the number of weeks.
    Weeks outside the range stay as stored.  A broken score rule in any week
    stops the run before anything is written.
    """
    job = WeeklyJob(spark, tables_dir, replace(cfg, mode="fixture"))
    past = job.for_weeks([cfg.snapshot_week - dt.timedelta(days=7 * i) for i in range(weeks)])
    broken = reduce(DataFrame.unionByName, [
        checks.score_invariant_checks(p.scores_unrounded)
        .where("violations > 0")
        .select(F.lit(str(p.cfg.snapshot_week)).alias("week"), "check_name", "violations")
        for p in past
    ]).collect()
    if broken:
        raise ValueError("score rules broken: " + ", ".join(f"{r.week} {r.check_name} ({r.violations})" for r in broken))
    scores = reduce(DataFrame.unionByName, [p.scores for p in past])
    path = f"{output_root(spark, tables_dir)}/marts/package_scores"
    sinks.write_snapshot(scores, path, STORED_MARTS["package_scores"])
    first = cfg.snapshot_week - dt.timedelta(days=7 * (weeks - 1))
    return sinks.read_snapshots(spark, path, scores.schema).where(
        F.col("snapshot_week").between(F.lit(first), F.lit(cfg.snapshot_week))
    ).select(*scores.columns)


def recovered_week_rescore(spark: SparkSession, tables_dir: str, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Grade the sources again with the retried fetches, rescore the stored week and show what that changed.

    Replaces the week's partitions of the source health and score marts.
    """
    job = WeeklyJob(spark, tables_dir, cfg)
    merged = recovery.merge_retries(job.t.ingest_outcomes, job.t.retried_outcomes)
    sources = health.source_health_run(merged, cfg.snapshot_week, cfg.min_usable_ratio, cfg.expected_sources)
    sources = job.store.materialize(sources, "recovered_source_health")
    this_week = F.col("snapshot_week") == cfg.snapshot_week
    rescored = job.store.materialize(recovery.regrade(
        job.t.stored_scores.where(this_week), job.t.stored_packages.where(this_week), job.health_rollup,
        health.health_rollup(sources, cfg.mode, cfg.critical_sources), cfg,
    ), "rescored")
    marts = f"{output_root(spark, tables_dir)}/marts"
    sinks.write_snapshot(sources, f"{marts}/source_health", STORED_MARTS["source_health"])
    scores = rescored.join(scoring.risk_rank(rescored), KEY).select(*scoring.SCORE_COLUMNS)
    sinks.write_snapshot(scores, f"{marts}/package_scores", STORED_MARTS["package_scores"])
    decisions = [c for d in recovery.DECISIONS for c in (f"first_{d}", d)]
    return rescored.select(*KEY, "risk_score", *decisions, "changed")


def export_contract_check(job: WeeklyJob) -> DataFrame:
    """Every published document against its declared contract."""
    docs = {
        "leaderboard": job.leaderboard,
        "package_details": job.details,
        "snapshot_metadata": job.metadata,
        "coverage": job.coverage,
        "source_health": job.source_health,
        "weekly_summary": job.summary,
    }
    return reduce(DataFrame.unionByName, [check_document(docs[name], name, ddl) for name, ddl in CONTRACTS.items()])
