"""A week with flagged packages, from hand-made rows to the exported bundle."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fraglens.config import DEFAULT_CONFIG, EXPECTED_SOURCES, SIGNAL_ORDER
from fraglens.operators import analysis, marts
from fraglens.operators.scoring import SCORE_COLUMNS
from fraglens.plans import run
from fraglens.plans.weekly import WeeklyJob

T = dt.date(2026, 4, 20)
NAME = "ecosystem string, package_name string"
#: ecosystem, name, importance, fragility, risk, tier, flagged, confidence, rank
SCORES = [
    ("npm", "a", 90.0, 50.0, 45.0, "High", True, "high", 1),
    ("npm", "b", 80.0, 50.0, 40.0, "High", True, "medium", 2),
    ("npm", "calm", 90.0, 20.0, 18.0, "Watch", False, "high", 3),
    ("pypi", "c", 100.0, 60.0, 60.0, "Critical", True, "high", 1),
]


@pytest.fixture
def job(spark, tmp_path):
    """A weekly job whose staged tables are replaced by the rows above; all sources are healthy."""
    job = WeeklyJob(spark, str(tmp_path), replace(DEFAULT_CONFIG, min_cohort=1))
    keys = [s[:2] for s in SCORES]
    job.scores_unrounded = spark.createDataFrame(
        [(T, "1", *s, 90.0, 3, 2) for s in SCORES],
        f"snapshot_week date, methodology_version string, {NAME}, importance_score double, fragility_score double, "
        "risk_score double, severity_tier string, flagged boolean, confidence string, importance_rank_within_ecosystem int, "
        "importance_percentile_within_eligible double, signals_above_threshold int, non_paired_signals_above_threshold int",
    ).select(*SCORE_COLUMNS)
    job.registry = spark.createDataFrame(
        [(*k, dt.date(2020, 1, 1), dt.date(2024, 4, 20), "https://github.com/o/r" if k[1] != "b" else None) for k in keys],
        f"{NAME}, first_release_date date, latest_release_date date, repository_url string",
    ).select("*", *[F.lit(None).cast("string").alias(c) for c in ("publisher", "homepage_url")],
             *[F.lit(False).alias(c) for c in ("is_deprecated", "is_archived", "is_stub_types")])
    job.repos = spark.createDataFrame(
        [("https://github.com/o/r", False, False, 7, "Rust", "o")],
        "repo_url string, is_archived boolean, is_disabled boolean, stars long, primary_language string, owner_login string")
    job.mapping = spark.createDataFrame([(*k, 80, "high", "x(+40), y(+40)") for k in keys],
                                        f"{NAME}, mapping_points int, mapping_bucket string, mapping_rationale string")
    job.eligibility = spark.createDataFrame(
        [(*k, True, None, False, 75.0) for k in keys],
        f"{NAME}, is_eligible boolean, exclusion_reason string, is_reduced_confidence_age boolean, age_months double")
    # the strongest signal is the release age, but for c the scorecard
    strengths = {k: [90.0, 10.0, 0.0, 0.0, 20.0, 0.0, 95.0 if k[1] == "c" else 30.0] for k in keys}
    job.fragility = spark.createDataFrame([(*k, *v) for k, v in strengths.items()],
                                          NAME + "".join(f", {s} double" for s in SIGNAL_ORDER))
    job.rollup = spark.createDataFrame(
        [("https://github.com/o/r", dt.date(2026, 3, 1), 5, 2, 0.8, 0.5, 9, 1, 4, 0, 0.0)],
        "repo_url string, last_commit_date date, commits_last_365d long, unique_contributors_last_365d long, "
        "top_contributor_share_365d double, top_contributor_share_all_time double, contributors_all_time long, "
        "releases_last_365d long, releases_prior_365d long, issues_opened_last_180d long, "
        "median_time_to_first_response_days double").withColumn("latest_release_date", F.lit(None).cast("date"))
    job.scorecards = spark.createDataFrame([("https://github.com/o/r", 0.5, T)],
                                           "repo_url string, aggregate_score double, scorecard_date date")
    job.source_health = spark.createDataFrame(
        [(s, T, "registry", "ok", False, 0, 10, dt.datetime(2026, 4, 19)) for s in EXPECTED_SOURCES],
        "source_name string, snapshot_week date, source_category string, status string, stale boolean, failure_count long, "
        "row_count long, last_success_at timestamp")
    job.importance_inputs = spark.createDataFrame([(*k, 5, 1.7) for k in keys],
                                                  f"{NAME}, dependent_count long, log_dependency_reach double")
    job.blocking = spark.createDataFrame([], "source_name string")
    return job


def test_findings_take_turns_between_ecosystems(job):
    got = [(r.finding_rank, r.package_name, r.risk_score, r.signal_name) for r in job.findings.orderBy("finding_rank").collect()]
    assert got == [(1, "c", 60.0, "openssf_scorecard"), (2, "a", 45.0, "release_recency"), (3, "b", 40.0, "release_recency")]
    summary = job.summary.first()
    assert summary.total_flagged == 3 and json.loads(summary.flagged_by_ecosystem) == {"npm": 2, "pypi": 1}
    assert [f["package_name"] for f in json.loads(summary.findings)] == ["c", "a", "b"]
    assert summary.headline == "3 packages met the conservative flag gate this week."


def test_flagged_packages_with_their_evidence(job):
    old = "The latest release was 730 days before the snapshot."
    rows = analysis.flagged_with_evidence(job.scores_unrounded, job.evidence, "npm").orderBy(F.desc("risk_score")).collect()
    assert [(r.package_name, r.risk_score) for r in rows] == [("a", 45.0), ("b", 40.0)]
    assert all(old in str(r.evidence) for r in rows)
    leaders = analysis.ecosystem_leaders(job.scores_unrounded, job.evidence).orderBy("ecosystem", "leader_rank").collect()
    assert [(r.ecosystem, r.leader_rank, r.package_name) for r in leaders] == [("npm", 1, "a"), ("npm", 2, "b"), ("pypi", 1, "c")]
    assert "OpenSSF Scorecard rates the repository 0.5 out of 10." in str(leaders[2].evidence)
    tiers = {tuple(r)[:3] for r in analysis.flagged_by_tier(job.scores_unrounded).collect()}
    assert tiers == {("npm", "High", 2), ("pypi", "Critical", 1)}
    found = marts.leaderboard_search(job.leaderboard, "CRIT", "pypi").collect()
    assert [r.package_name for r in found] == ["c"]


def test_details_hold_signals_by_strength(job):
    got = {r.package_name: r for r in job.details.collect()}
    assert [s.signal_name for s in got["c"].signals[:3]] == [
        "openssf_scorecard", "release_recency", "all_time_contribution_concentration"]
    assert len(got["c"].signals) == 7 and got["c"].mapping.rationale == ["x(+40)", "y(+40)"]
    assert got["a"].last_commit_date == dt.date(2026, 3, 1) and got["b"].last_commit_date is None


def test_a_clean_week_passes_the_gate_and_is_exported(spark, job, tmp_path):
    assert job.gate.collect() == []
    assert run.export_contract_check(job).where("violations > 0").collect() == []
    written = {r.dataset: r.path for r in run.export_bundle(job, str(tmp_path)).collect()}
    assert set(written) == set(run.published_datasets(job))
    board = [json.loads(r.value) for r in spark.read.text(f"{written['leaderboard']}/data").collect()]
    assert [(r["ecosystem"], r["package_name"], r["flagged"]) for r in board] == [(s[0], s[1], s[6]) for s in SCORES]


def test_broken_rows_block_the_export(spark, job, tmp_path):
    job.scores_unrounded = job.scores_unrounded.withColumn("confidence", F.lit("low")).withColumn("risk_score", F.lit(20.0))
    job.blocking = spark.createDataFrame([("deps_dev",)], "source_name string")
    failures = {r.failure: r.violations for r in job.gate.collect()}
    assert failures == {"package_scores:flagged_low_confidence": 3, "package_scores:flagged_risk_below_30": 3,
                        "package_scores:unrated_not_low": 4, "blocking:deps_dev": 1}
    assert {r.status for r in run.export_bundle(job, str(tmp_path)).collect()} == {"blocked"}
