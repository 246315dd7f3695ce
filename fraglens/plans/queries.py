"""One function per published query, each taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the landed Parquet tables.  Every
function builds a fresh ``WeeklyJob`` for the default configuration (anchor
Monday 2026-04-20, methodology 0.5.0, live mode) and returns a DataFrame with
the published columns; tables that it shares with other steps are stored first.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.config import DEFAULT_CONFIG
from fraglens.functions import iso_week_label
from fraglens.operators import analysis, checks, extract, health, impact, marts, registry, scoring, tiers, universe
from fraglens.plans import history, run
from fraglens.plans.storage import shared_folder
from fraglens.plans.weekly import WeeklyJob
from fraglens.sources import payloads
from fraglens.streaming.source_status import run_source_status_stream

KEY = ["ecosystem", "package_name"]


def _job(spark: SparkSession, tables_dir: str) -> WeeklyJob:
    return WeeklyJob(spark, tables_dir, DEFAULT_CONFIG)


def _latest_of(spark: SparkSession, tables_dir: str, source_name: str) -> DataFrame:
    """Latest fetches of one source; no other source's payloads are moved."""
    landed = _job(spark, tables_dir).t.landed_payloads
    return payloads.latest_fetch_per_target(landed.where(F.col("source_name") == source_name))


# -- whole-job entry points ------------------------------------------------------

def weekly_scoring_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run.weekly_scoring_run(spark, tables_dir)


def snapshot_partition_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run.snapshot_partition_write(spark, tables_dir)


def snapshot_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run.snapshot_backfill(spark, tables_dir)


def recovered_week_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run.recovered_week_rescore(spark, tables_dir)


def public_bundle_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run.public_bundle_export(spark, tables_dir)


def analysis_queries_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All canonical analysis answers as one long table: question, ecosystem, package and answer text."""
    j = _job(spark, tables_dir)
    parts = []
    for eco in ("npm", "pypi"):
        q = analysis.flagged_with_evidence(j.scores_unrounded, j.evidence, eco)
        parts.append(q.select(F.lit("flagged_with_evidence").alias("question"), "ecosystem", "package_name",
                              F.concat_ws(" ; ", F.format_string("risk %.1f", "risk_score"), "evidence").alias("answer")))
    parts.append(analysis.flagged_by_tier(j.scores_unrounded).select(
        F.lit("flagged_by_tier").alias("question"), "ecosystem", F.col("severity_tier").alias("package_name"),
        F.col("flagged_count").cast("string").alias("answer")))
    parts.append(analysis.near_misses(j.scores_unrounded, j.flags).select(
        F.lit("near_misses").alias("question"), "ecosystem", "package_name", F.col("reason").alias("answer")))
    parts.append(analysis.archived_exclusions(j.packages).select(
        F.lit("archived_exclusions").alias("question"), "ecosystem", "package_name",
        F.format_string("deprecated=%s archived=%s", "is_deprecated", "is_archived").alias("answer")))
    parts.append(analysis.unmappable_exclusions(j.packages).select(
        F.lit("unmappable_exclusions").alias("question"), "ecosystem", "package_name",
        F.format_string("%s (%d points)", "mapping_bucket", "mapping_points").alias("answer")))
    parts.append(analysis.ecosystem_leaders(j.scores_unrounded, j.evidence).select(
        F.lit("ecosystem_leaders").alias("question"), "ecosystem", "package_name", F.col("evidence").alias("answer")))
    parts.append(analysis.tier_changes(j.t.stored_scores, j.cfg.snapshot_week).select(
        F.lit("tier_changes").alias("question"), "ecosystem", "package_name",
        F.concat_ws(" -> ", "previous_tier", "severity_tier").alias("answer")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- landed payloads -----------------------------------------------------------------

def landed_payload_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.landed_payload_audit(_job(spark, tables_dir).t.landed_payloads)


def latest_fetch_per_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.latest_fetch_per_target(_job(spark, tables_dir).t.landed_payloads)


def npm_package_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.npm_package_extract(_job(spark, tables_dir).latest)


def pypi_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.pypi_release_dates(_job(spark, tables_dir).latest)


def pypi_package_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.pypi_package_extract(_job(spark, tables_dir).latest)


def repo_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).repos


def scorecard_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).scorecards


def pypi_scaled_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.pypi_scaled_downloads(_job(spark, tables_dir).latest)


def trailing_npm_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    return extract.trailing_npm_downloads(j.t.daily_downloads, j.npm_packages, j.latest, j.cfg.snapshot_week,
                                          j.cfg.download_days)


def repo_url_canonicalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    return extract.repo_url_canonicalize(j.npm_packages, j.pypi_packages)


def stub_package_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.stub_package_flags(_job(spark, tables_dir).latest)


def registry_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).registry


def package_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).links


def package_key_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.package_key_normalize(_job(spark, tables_dir).t.package_advisories).select(
        "ecosystem", "package_name", "advisory_id"
    )


def repo_fetch_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).targets


# -- universe -------------------------------------------------------------------------

def latest_edge_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe.latest_edge_snapshot(_job(spark, tables_dir).t.dependency_edges)


def top_direct_dependents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe.top_direct_dependents(_job(spark, tables_dir).t.dependency_edges, "NPM", 100)


def download_rank_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe.download_rank_universe(_latest_of(spark, tables_dir, "download_ranking"), 100)


def universe_list_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest_of(spark, tables_dir, "universe_list")
    return universe.universe_list_read(latest, "npm", 100).unionByName(universe.universe_list_read(latest, "pypi", 100))


def universe_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest_of(spark, tables_dir, "universe_list")
    fresh = universe.fresh_lists(_job(spark, tables_dir).t.dependency_edges)
    npm, pypi = (universe.universe_overlap(universe.universe_list_read(latest, e), fresh.where(F.col("ecosystem") == e), e)
                 for e in universe.ECOSYSTEM_SYSTEMS)
    return npm.unionByName(pypi)


def universe_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).universe


def dependency_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).deps


# -- activity --------------------------------------------------------------------------

def commit_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).commit_identities


def commit_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).commit_activity


def contributor_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).contributor_concentration


def release_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).release_cadence


def eligible_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).eligible_issues


def first_maintainer_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).first_responses


def issue_responsiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).issue_responsiveness


def repo_signal_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).rollup


def vulnerability_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).vulns


def week_anchor_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    days = j.t.daily_downloads.select("day").distinct()
    monday = F.trunc("day", "week")
    return days.select(
        "day",
        monday.alias("snapshot_week"),
        iso_week_label(monday).alias("week_label"),
        F.lit(j.cfg.methodology_version).alias("methodology_version"),
    )


# -- health ------------------------------------------------------------------------------

def health_log_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).health_lines.select(
        "seq", "source_name", "status", "last_success_at", "stale", "failure_count", "note", "latency_ms",
        "row_count", "window",
    )


def latest_source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).latest_status


def expected_source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).expected_status


def blocking_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).blocking


def ingest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    return health.ingest_status(j.t.ingest_outcomes, j.cfg.min_usable_ratio)


def source_health_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).source_health


def health_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).health_rollup


def source_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the health log into the latest status per (week, source).

    The stream's checkpoint and result live in the shared checkpoint folder,
    keyed by the input folder and its oldest log file, so a rerun resumes where
    the last one stopped, and a log that was replaced in place is read anew.
    """
    base = shared_folder(spark)
    log = spark.read.parquet(f"{tables_dir.rstrip('/')}/health_log.parquet")
    version = log.agg(F.min(F.struct("_metadata.file_modification_time", "_metadata.file_size"))).first()[0]
    tag = hashlib.sha1(f"{tables_dir.rstrip('/')} {version}".encode()).hexdigest()[:12]
    # The glob also picks up log files appended later next to the first one.
    log_files = f"{tables_dir.rstrip('/')}/health_log*.parquet"
    return run_source_status_stream(spark, log_files, f"{base}/fraglens-streams/source_status/{tag}")


# -- scoring -------------------------------------------------------------------------------

def repo_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).mapping


def package_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).eligibility


def importance_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).importance_inputs


def cohort_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).percentiles


def midrank_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    return scoring.midrank_percentiles(j.registry, j.eligibility)


def importance_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).importance


def fragility_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).fragility


def risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).tiers.select(
        *KEY, "risk_score", "confidence", "severity_tier", "signals_above_threshold",
        "non_paired_signals_above_threshold",
    )


def risk_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).ranks


def flag_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).flags


def package_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship weekly score table (rounded on output)."""
    return _job(spark, tables_dir).scores


# -- marts ----------------------------------------------------------------------------------

def packages_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).packages


def package_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).evidence


def primary_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).primary


def weekly_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).findings


def coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).coverage


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).leaderboard


def package_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published nested records, rendered as one JSON document per package."""
    return marts.render_json(_job(spark, tables_dir).details, KEY)


def weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).summary


def snapshot_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).metadata


def importance_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.importance_bands(_job(spark, tables_dir).leaderboard)


def leaderboard_search(spark: SparkSession, tables_dir: str, text: str = "", ecosystem: str = "npm") -> DataFrame:
    return marts.leaderboard_search(_job(spark, tables_dir).leaderboard, text, ecosystem)


# -- analysis --------------------------------------------------------------------------------

def flagged_with_evidence(spark: SparkSession, tables_dir: str, ecosystem: str = "npm") -> DataFrame:
    j = _job(spark, tables_dir)
    return analysis.flagged_with_evidence(j.scores_unrounded, j.evidence, ecosystem)


def flagged_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.flagged_by_tier(_job(spark, tables_dir).scores_unrounded)


def near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    return analysis.near_misses(j.scores_unrounded, j.flags)


def archived_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.archived_exclusions(_job(spark, tables_dir).packages)


def unmappable_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.unmappable_exclusions(_job(spark, tables_dir).packages)


def ecosystem_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    return analysis.ecosystem_leaders(j.scores_unrounded, j.evidence)


def tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier changes of the anchor week against the last stored week with the same methodology."""
    j = _job(spark, tables_dir)
    return analysis.tier_changes(j.t.stored_scores, j.cfg.snapshot_week)


def signal_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    return analysis.signal_coverage(j.rollup, j.scores_unrounded)


# -- checks ------------------------------------------------------------------------------------

def score_invariant_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.score_invariant_checks(_job(spark, tables_dir).scores_unrounded)


def package_invariant_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    return checks.package_invariant_checks(j.packages, j.scorecards)


def evidence_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.evidence_completeness_check(_job(spark, tables_dir).evidence)


def findings_sequence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    return checks.findings_sequence_check(j.findings, j.cfg.findings_k)


def cross_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    return checks.cross_table_checks(j.scores_unrounded, j.packages, j.importance_inputs)


def min_cohort_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    return checks.min_cohort_check(j.scores_unrounded, j.cfg.required_ecosystems, j.cfg.min_cohort)


def export_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run.export_contract_check(_job(spark, tables_dir))


def column_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null, unique, accepted-value and sign checks over the stored marts."""
    j = _job(spark, tables_dir)
    return checks.column_checks({
        "packages_current": j.packages, "package_scores": j.scores_unrounded, "package_evidence": j.evidence,
        "source_health": j.source_health,
    })


def publish_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).gate


# -- impact ------------------------------------------------------------------------

def advisory_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _job(spark, tables_dir).t
    return impact.advisory_reach(t.package_advisories, t.advisories, t.dependency_edges)


def maintenance_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    return impact.maintenance_depth(j.t.commit_log, j.registry, j.cfg.snapshot_week, j.cfg.commit_days)


def unmapped_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages excluded for a weak repository mapping, scored as if they were eligible."""
    j = _job(spark, tables_dir)
    wider = scoring.cohort_percentiles(j.importance_inputs, impact.with_unmappable(j.eligibility))
    importance = scoring.importance_scores(j.store.materialize(wider, "wider_percentiles"), j.cfg)
    return impact.unmapped_importance(j.packages, importance, j.importance_inputs, j.cfg.min_importance_percentile)


def source_gap_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    return impact.source_gap_impact(
        j.t.ingest_outcomes, j.registry, j.importance, j.source_health, j.cfg.expected_sources, j.cfg.critical_sources
    )


def known_state_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packages listed by hand a week before the anchor, against the stored tables of the anchor week."""
    j = _job(spark, tables_dir)
    week, scores, packages = F.col("snapshot_week"), j.t.stored_scores, j.t.stored_packages
    listed = packages.where((week == j.cfg.snapshot_week - dt.timedelta(days=7)) & F.col("expected_state").isNotNull())
    return checks.known_state_check(
        listed, scores.where(week == j.cfg.snapshot_week), packages.where(week == j.cfg.snapshot_week)
    )


def dependent_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _job(spark, tables_dir)
    scores = j.t.stored_scores.where(F.col("snapshot_week") == j.cfg.snapshot_week)
    return impact.dependent_exposure(j.t.dependency_edges, j.t.package_advisories, j.t.advisories, scores)


# -- several weeks -------------------------------------------------------------------

def universe_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, folder = history.stored_tables(spark, tables_dir)
    cfg = DEFAULT_CONFIG
    return history.universe_runs(t.dependency_edges, t.landed_payloads, folder, cfg.universe_size, cfg.universe_overlap_threshold)


def publication_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, folder = history.stored_tables(spark, tables_dir)
    return history.publication_replay(t.stored_scores, t.health_log, folder)


def tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, folder = history.stored_tables(spark, tables_dir)
    return history.tier_history(t.stored_scores, folder)


def gate_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each risk floor would flag in the anchor week, with the other limits of the flag gate as they are."""
    j = _job(spark, tables_dir)
    return tiers.gate_calibration(
        j.t.stored_scores.where(F.col("snapshot_week") == j.cfg.snapshot_week), j.cfg.min_strong_signals,
        j.cfg.min_non_release_signals, j.cfg.min_importance_percentile, j.cfg.flag_confidence)
