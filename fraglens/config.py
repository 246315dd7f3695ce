"""Scoring constants (methodology 0.5.0) as one frozen record.

Operators take the values they need as parameters; nothing reads the wall
clock.  The anchor ``snapshot_week`` is the Monday that ends every window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The seven fragility signals in "signal order"; ties between equal signals
# are always broken by this order.
SIGNAL_ORDER: tuple[str, ...] = (
    "release_recency",
    "commit_recency",
    "release_cadence_decay",
    "issue_responsiveness",
    "all_time_contribution_concentration",
    "recent_commit_concentration_365d",
    "openssf_scorecard",
)

# Sources every weekly run expects, and the ones whose failure blocks scoring.
EXPECTED_SOURCES: tuple[str, ...] = (
    "npm_registry",
    "pypi_registry",
    "deps_dev",
    "github_repos",
    "github_commits",
    "github_releases",
    "github_issues",
    "github_contributors",
    "osv",
    "openssf_scorecard",
)
CRITICAL_SOURCES: tuple[str, ...] = ("npm_registry", "pypi_registry", "deps_dev", "github_repos")

# Severity tiers from best to worst with their lower risk bounds; Unrated sits
# outside the scale and is used when confidence is low.
TIER_ORDER: tuple[str, ...] = ("Critical", "High", "Elevated", "Watch", "Stable", "Unrated")

# Repository-mapping rules in the order they are reported, with their points.
MAPPING_RULES: tuple[tuple[str, int], ...] = (
    ("registry_repo_url_resolves", 40),
    ("homepage_resolves_same_repo", 10),
    ("repo_manifest_matches_package", 30),
    ("deps_dev_source_repo_match", 20),
    ("openssf_scorecard_present", 10),
    ("repo_owner_matches_publisher", 10),
)
MONOREPO_NOTE = "monorepo_cap_applied(medium_max)"

# Advisory severities from least to most severe (MEDIUM is read as MODERATE).
SEVERITY_RANK: tuple[str, ...] = ("LOW", "MODERATE", "HIGH", "CRITICAL")


@dataclass(frozen=True)
class ScoringConfig:
    snapshot_week: dt.date = dt.date(2026, 4, 20)
    methodology_version: str = "0.5.0"
    mode: str = "live"

    # importance: weighted mean of per-ecosystem percentiles
    weight_reach: float = 0.60
    weight_downloads: float = 0.25
    weight_exposure: float = 0.15

    # fragility: weighted sum of 0-100 signals, in signal order
    fragility_weights: tuple[float, ...] = (0.25, 0.20, 0.15, 0.15, 0.08, 0.07, 0.10)

    # ramps (lo, hi)
    release_days_ramp: tuple[float, float] = (90.0, 540.0)
    commit_days_ramp: tuple[float, float] = (30.0, 365.0)
    issue_median_ramp: tuple[float, float] = (7.0, 90.0)
    share_ramp: tuple[float, float] = (0.30, 0.90)
    min_prior_releases: int = 2
    min_issues: int = 5

    # windows in days
    download_days: int = 90
    commit_days: int = 365
    release_days: int = 365
    issue_days: int = 180
    pypi_download_factor: int = 3

    # eligibility
    days_per_month: float = 30.4375
    min_age_months: float = 12.0
    reduced_confidence_age_months: float = 24.0

    # mapping
    bucket_high: int = 70
    bucket_medium: int = 40
    monorepo_manifests: int = 5
    monorepo_cap: int = 69

    # tiers: lower bounds of Watch, Elevated, High, Critical
    tier_watch: float = 15.0
    tier_elevated: float = 25.0
    tier_high: float = 30.0
    tier_critical: float = 50.0

    # flag gate
    signal_threshold: float = 40.0
    min_risk: float = 30.0
    min_strong_signals: int = 2
    min_non_release_signals: int = 1
    min_importance_percentile: float = 75.0
    flag_tiers: tuple[str, ...] = ("High", "Critical")
    flag_confidence: tuple[str, ...] = ("medium", "high")

    # source health
    min_usable_ratio: float = 0.90

    # universe
    universe_size: int = 500
    universe_overlap_threshold: float = 0.95

    # ingestion caps (None = no cap)
    commit_cap: int | None = None
    contributor_cap: int | None = None

    # publication
    findings_k: int = 5
    min_cohort: int = 50
    required_ecosystems: tuple[str, ...] = ("npm", "pypi")
    expected_sources: tuple[str, ...] = field(default=EXPECTED_SOURCES)
    critical_sources: tuple[str, ...] = field(default=CRITICAL_SOURCES)

    def with_week(self, week: dt.date) -> "ScoringConfig":
        if week.weekday() != 0:
            raise ValueError(f"snapshot week must be a Monday, got {week}")
        return ScoringConfig(**{**self.__dict__, "snapshot_week": week})


DEFAULT_CONFIG = ScoringConfig()
