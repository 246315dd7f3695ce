"""The weekly job over the landed tables.

``WeeklyJob`` builds each intermediate table once per instance.  Tables that
several steps read (the registry, the roll-ups, the scores) are stored when
first asked for, which runs Spark jobs; the others stay lazy.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.config import DEFAULT_CONFIG, ScoringConfig
from fraglens.functions import date_lit, ts_lit
from fraglens.operators import activity, checks, daily, extract, health, marts, registry, scoring, universe
from fraglens.plans.storage import RunStore
from fraglens.sources.payloads import latest_fetch_per_target, payload_status
from fraglens.sources.tables import Tables


class WeeklyJob:
    def __init__(self, spark: SparkSession, tables_dir: str, cfg: ScoringConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.tables_dir = tables_dir
        self.cfg = cfg
        self.t = Tables(spark, tables_dir)
        self.store = RunStore(spark)

    def for_weeks(self, weeks: list[dt.date]) -> list[WeeklyJob]:
        """The jobs of ``weeks`` over the same landed tables, which are read once for all of them.

        Event tables are reduced to days that the weeks share.  Payloads,
        advisories and fetch outcomes have no history, so the tables made from
        them are shared too; dependency edges that were recorded from a week
        on are left out of it.
        """
        cfg, first, last = self.cfg, min(weeks), max(weeks)
        commits = self._keep(daily.commit_activity(
            daily.commit_days(self.t.commit_log, first, last, cfg.commit_days), *weeks, days=cfg.commit_days, cap=cfg.commit_cap,
        ), "commit_activity")
        releases = self._keep(
            daily.release_cadence(daily.release_days(self.t.repo_releases), *weeks, days=cfg.release_days), "release_cadence")
        issues = self._keep(
            daily.answered_issues(self.t.repo_issues, self.t.issue_comments, first, last, cfg.issue_days), "answered_issues")
        downloads = self._keep(daily.download_days(self.t.daily_downloads, first, last, cfg.download_days), "download_days")
        contributors = self._keep(self.contributor_concentration, "contributor_concentration")
        staged = self._keep(registry.registry_staging(
            self.latest, self.npm_packages, self.pypi_records, downloads, last, cfg.download_days,
            (*registry.REGISTRY_COLUMNS, "raw_name"),
        ), "staged")
        targets = self._keep(registry.repo_fetch_targets(staged), "targets")
        vulns = self._keep(activity.vulnerability_rollup(staged, self.t.package_advisories, self.t.advisories), "vulns")
        fetches = self._keep(self.t.ingest_outcomes.where(F.col("source_name") == "github_commits"), "commit_fetches")
        lists = self._keep(self.latest.where(F.col("source_name") == "universe_list"), "stored_lists")
        newest = universe.newest_snapshot_days(self.t.dependency_edges, weeks)
        fresh = self._keep(
            universe.fresh_lists_of_days(self.t.dependency_edges, {day for day in newest.values() if day}, cfg.universe_size), "fresh_lists")
        jobs = []
        for week in weeks:
            past = WeeklyJob(self.spark, self.tables_dir, cfg.with_week(week))
            past.latest, past.repos, past.scorecards = self.latest, self.repos, self.scorecards
            past.npm_packages, past.pypi_records = self.npm_packages, self.pypi_records
            past.edges = self.t.dependency_edges.where(F.col("snapshot_at") < ts_lit(week))
            past.fresh_lists, past.stored_lists = fresh.where(F.col("day") == F.lit(newest[week])).drop("day"), lists
            past.daily_downloads, past.contributor_concentration = downloads, contributors
            past.registry = self._keep(registry.with_npm_downloads(staged, extract.trailing_npm_downloads(
                downloads, self.npm_packages, self.latest, week, cfg.download_days)), f"registry-{week}")
            past.targets, past.vulns, past.commit_fetches = targets, vulns, fetches
            past.source_health = self.source_health.withColumn("snapshot_week", date_lit(week))
            past.commit_activity, past.release_cadence = (
                df.where(F.col("week") == date_lit(week)).drop("week") for df in (commits, releases))
            past.issue_responsiveness = daily.issue_responsiveness(issues, week, cfg.issue_days)
            jobs.append(past)
        return jobs

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.store.materialize(df, name)

    # -- landed payloads -------------------------------------------------
    @cached_property
    def latest(self) -> DataFrame:
        # the payload status is computed once here, so extractors do not validate JSON again
        latest = latest_fetch_per_target(self.t.landed_payloads).withColumn("status", payload_status())
        return self._keep(latest, "latest")

    @cached_property
    def npm_packages(self) -> DataFrame:
        return self._keep(extract.npm_package_extract(self.latest), "npm_packages")

    @cached_property
    def pypi_packages(self) -> DataFrame:
        return extract.pypi_package_extract(self.latest)

    @cached_property
    def pypi_records(self) -> DataFrame:
        return self._keep(registry.pypi_with_downloads(self.latest, self.cfg.pypi_download_factor), "pypi_records")

    @cached_property
    def repos(self) -> DataFrame:
        return self._keep(extract.repo_extract(self.latest), "repos")

    @cached_property
    def scorecards(self) -> DataFrame:
        return self._keep(extract.scorecard_extract(self.latest), "scorecards")

    @cached_property
    def daily_downloads(self) -> DataFrame:
        return self.t.daily_downloads

    @cached_property
    def registry(self) -> DataFrame:
        return self._keep(registry.registry_staging(
            self.latest, self.npm_packages, self.pypi_records, self.daily_downloads, self.cfg.snapshot_week,
            self.cfg.download_days,
        ), "registry")

    # -- universe ----------------------------------------------------------
    @cached_property
    def edges(self) -> DataFrame:
        return self.t.dependency_edges

    @cached_property
    def fresh_lists(self) -> DataFrame:
        return self._keep(universe.fresh_lists(self.edges, self.cfg.universe_size), "fresh_lists")

    @cached_property
    def stored_lists(self) -> DataFrame:
        """Payloads among which the previously stored lists are."""
        return self.latest

    @cached_property
    def universe(self) -> DataFrame:
        npm, pypi = (universe.universe_refresh(self.fresh_lists, self.stored_lists, e, self.cfg.universe_size, self.cfg.universe_overlap_threshold)
                     for e in universe.ECOSYSTEM_SYSTEMS)
        return self._keep(npm.unionByName(pypi), "universe")

    @cached_property
    def deps(self) -> DataFrame:
        return self._keep(universe.dependency_signals(self.universe, self.registry), "deps")

    # -- repository roll-ups ----------------------------------------------
    @cached_property
    def targets(self) -> DataFrame:
        return registry.repo_fetch_targets(self.registry)

    @cached_property
    def commit_identities(self) -> DataFrame:
        return activity.commit_identities(self.t.commit_log)

    @cached_property
    def commit_activity(self) -> DataFrame:
        return activity.commit_activity(
            self.t.commit_log, self.cfg.snapshot_week, self.cfg.commit_days, self.cfg.commit_cap
        )

    @cached_property
    def contributor_concentration(self) -> DataFrame:
        return activity.contributor_concentration(self.t.contributions, self.cfg.contributor_cap)

    @cached_property
    def release_cadence(self) -> DataFrame:
        return activity.release_cadence(self.t.repo_releases, self.cfg.snapshot_week, self.cfg.release_days)

    @cached_property
    def eligible_issues(self) -> DataFrame:
        return activity.eligible_issues(self.t.repo_issues, self.cfg.snapshot_week, self.cfg.issue_days)

    @cached_property
    def first_responses(self) -> DataFrame:
        return activity.first_maintainer_response(self.eligible_issues, self.t.issue_comments, self.cfg.snapshot_week)

    @cached_property
    def issue_responsiveness(self) -> DataFrame:
        return activity.issue_responsiveness(self.t.repo_issues, self.eligible_issues, self.first_responses)

    @cached_property
    def commit_fetches(self) -> DataFrame:
        """Fetch outcomes among which those of the commit source are."""
        return self.t.ingest_outcomes

    @cached_property
    def rollup(self) -> DataFrame:
        return self._keep(activity.repo_signal_rollup(
            self.targets, self.commit_activity, self.contributor_concentration, self.release_cadence,
            self.issue_responsiveness, self.commit_fetches,
        ), "rollup")

    @cached_property
    def vulns(self) -> DataFrame:
        return activity.vulnerability_rollup(self.registry, self.t.package_advisories, self.t.advisories)

    # -- health -------------------------------------------------------------
    @cached_property
    def source_health(self) -> DataFrame:
        return self._keep(health.source_health_run(
            self.t.ingest_outcomes, self.cfg.snapshot_week, self.cfg.min_usable_ratio, self.cfg.expected_sources
        ), "source_health")

    @cached_property
    def health_rollup(self) -> DataFrame:
        return health.health_rollup(self.source_health, self.cfg.mode, self.cfg.critical_sources)

    @cached_property
    def health_lines(self) -> DataFrame:
        return health.health_log_read(self.t.health_log, self.cfg.snapshot_week)

    @cached_property
    def latest_status(self) -> DataFrame:
        return health.latest_source_status(self.health_lines)

    # -- scoring --------------------------------------------------------------
    @cached_property
    def mapping(self) -> DataFrame:
        return self._keep(scoring.repo_mapping(self.registry, self.repos, self.deps, self.scorecards, self.cfg), "mapping")

    @cached_property
    def eligibility(self) -> DataFrame:
        return self._keep(scoring.package_eligibility(self.registry, self.mapping, self.repos, self.cfg), "eligibility")

    @cached_property
    def importance_inputs(self) -> DataFrame:
        return self._keep(scoring.importance_inputs(self.registry, self.deps, self.vulns), "importance_inputs")

    @cached_property
    def percentiles(self) -> DataFrame:
        return self._keep(scoring.cohort_percentiles(self.importance_inputs, self.eligibility), "percentiles")

    @cached_property
    def importance(self) -> DataFrame:
        return self._keep(scoring.importance_scores(self.percentiles, self.cfg), "importance")

    @cached_property
    def fragility(self) -> DataFrame:
        return scoring.fragility_signals(self.registry, self.rollup, self.scorecards, self.cfg)

    @cached_property
    def tiers(self) -> DataFrame:
        return self._keep(scoring.risk_tiers(
            self.importance, self.fragility, self.mapping, self.eligibility, self.health_rollup, self.cfg
        ), "tiers")

    @cached_property
    def ranks(self) -> DataFrame:
        return scoring.risk_rank(self.tiers)

    @cached_property
    def flags(self) -> DataFrame:
        return scoring.flag_decisions(self.registry, self.eligibility, self.tiers, self.importance, self.cfg)

    @cached_property
    def scores_unrounded(self) -> DataFrame:
        return self._keep(
            scoring.package_scores_unrounded(self.tiers, self.ranks, self.importance, self.flags, self.cfg),
            "scores_unrounded",
        )

    @cached_property
    def scores(self) -> DataFrame:
        return scoring.round_scores(self.scores_unrounded)

    @cached_property
    def links(self) -> DataFrame:
        return registry.package_links(self.registry)

    def snapshot_columns(self) -> list:
        return [
            F.lit(self.cfg.snapshot_week).cast("date").alias("snapshot_week"),
            F.lit(self.cfg.methodology_version).alias("methodology_version"),
        ]

    # -- marts ------------------------------------------------------------------
    @cached_property
    def packages(self) -> DataFrame:
        return self._keep(
            marts.packages_current(self.registry, self.mapping, self.repos, self.eligibility, self.cfg), "packages"
        )

    @cached_property
    def evidence(self) -> DataFrame:
        return self._keep(
            marts.package_evidence(self.fragility, self.registry, self.rollup, self.scorecards, self.cfg), "evidence"
        )

    @cached_property
    def primary(self) -> DataFrame:
        return marts.primary_findings(self.fragility)

    @cached_property
    def findings(self) -> DataFrame:
        return marts.weekly_findings(self.scores, self.primary, self.cfg.findings_k)

    @cached_property
    def coverage(self) -> DataFrame:
        return marts.coverage_summary(self.packages, self.scores, self.cfg)

    @cached_property
    def leaderboard(self) -> DataFrame:
        return marts.leaderboard(self.scores_unrounded, self.primary)

    @cached_property
    def details(self) -> DataFrame:
        return marts.package_details(self.packages, self.scores_unrounded, self.evidence, self.rollup)

    @cached_property
    def summary(self) -> DataFrame:
        return marts.weekly_summary(self.findings, self.coverage, self.cfg)

    @cached_property
    def metadata(self) -> DataFrame:
        return marts.snapshot_metadata(self.packages, self.source_health, self.cfg)

    # -- checks -------------------------------------------------------------------
    @cached_property
    def expected_status(self) -> DataFrame:
        return health.expected_source_status(self.latest_status, self.cfg.expected_sources)

    @cached_property
    def blocking(self) -> DataFrame:
        return health.blocking_sources(self.expected_status, self.latest_status, self.cfg.critical_sources)

    def check_results(self) -> list[DataFrame]:
        return [
            checks.score_invariant_checks(self.scores_unrounded),
            checks.package_invariant_checks(self.packages, self.scorecards),
            checks.findings_sequence_check(self.findings, self.cfg.findings_k),
            checks.cross_table_checks(self.scores_unrounded, self.packages, self.importance_inputs),
            checks.min_cohort_check(self.scores_unrounded, self.cfg.required_ecosystems, self.cfg.min_cohort).select(
                F.lit("package_scores").alias("table_name"),
                F.concat(F.lit("min_cohort:"), "ecosystem").alias("check_name"),
                "violations",
            ),
        ]

    @cached_property
    def gate(self) -> DataFrame:
        return self._keep(
            checks.publish_gate(
                self.check_results(),
                {"package_scores": self.scores, "packages_current": self.packages,
                 "source_health_run": self.source_health},
                self.blocking,
                self.cfg.mode,
            ),
            "gate",
        )
