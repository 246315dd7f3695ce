"""What a week's run may change: gating before storing, expected package states, GitHub links and unanswered issues."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from fraglens.config import DEFAULT_CONFIG
from fraglens.operators import activity, checks, extract, marts
from fraglens.plans import run
from fraglens.plans.export_contracts import check_document
from fraglens.sources import sinks
from tests.test_flagged_week import SCORES, T, job

FETCHED = dt.datetime(2026, 4, 19)


def _pypi(spark, infos):
    rows = [("pypi_registry", name, i, FETCHED, "ok", json.dumps({"info": info})) for i, (name, info) in enumerate(infos.items())]
    return spark.createDataFrame(rows, "source_name string, target string, fetch_id long, fetched_at timestamp, outcome string, payload string")


def test_repository_is_the_first_github_url(spark):
    infos = {
        "keyed": {"project_urls": {"Docs": "https://github.com/o/docs", "Source": "https://GitHub.com/o/Keyed"}},
        "key-elsewhere": {"project_urls": {"Source": "https://gitlab.com/o/r", "Docs": "https://x.org", "Issues": "https://github.com/o/r/issues"}},
        "home-only": {"project_urls": {"Source": "https://gitlab.com/o/r"}, "home_page": "http://github.com/o/home"},
        "no-urls": {"project_urls": None, "home_page": "https://github.com/o/none"},
        "other-hosts": {"project_urls": {"Source": "https://gitlab.com/o/r"}, "home_page": "https://example.org"},
        "bare": {},
    }
    got = {r.package_name: r.repository_url_raw for r in extract.pypi_package_extract(_pypi(spark, infos)).collect()}
    assert got == {
        "keyed": "https://GitHub.com/o/Keyed", "key-elsewhere": "https://github.com/o/r/issues",
        "home-only": "http://github.com/o/home", "no-urls": "https://github.com/o/none", "other-hosts": None, "bare": None,
    }


def test_issues_nobody_answered_are_not_answered_at_once(spark, job):
    opened = dt.datetime(2026, 3, 1)
    urls = ["https://github.com/o/r", "https://github.com/o/quiet"]
    issues = spark.createDataFrame(
        [(urls[0], n, opened, "user", "User", "NONE", False, "t") for n in range(6)],
        "repo_url string, number long, created_at timestamp, user_login string, user_type string, author_association string, "
        "is_pull_request boolean, title string")
    comments = spark.createDataFrame([], "repo_url string, number long, created_at timestamp, user_login string, user_type string, author_association string")
    eligible = activity.eligible_issues(issues, T)
    answered = activity.issue_responsiveness(issues, eligible, activity.first_maintainer_response(eligible, comments, T))
    def none(columns):
        return spark.createDataFrame([], "repo_url string, " + columns)
    rollup = activity.repo_signal_rollup(
        spark.createDataFrame([(u,) for u in urls], "repo_url string"),
        none("last_commit_date date, commits_last_365d long, unique_contributors_last_365d long, top_contributor_share_365d double"),
        none("top_contributor_share_all_time double, contributors_all_time long"),
        none("releases_last_365d long, releases_prior_365d long, latest_release_tag string, latest_release_date date"),
        answered, spark.createDataFrame([], "source_name string, target string, usable boolean"))
    medians = {r.repo_url: r.median_time_to_first_response_days for r in rollup.collect()}
    assert medians == {urls[0]: None, urls[1]: 0.0}
    evidence = marts.package_evidence(job.fragility, job.registry, rollup, job.scorecards, DEFAULT_CONFIG)
    sentence = evidence.where("package_name = 'a' and signal_name = 'issue_responsiveness'").first().evidence
    assert sentence == "None of 6 outside issues in 180 days got a maintainer reply."


def test_long_contributor_lists_count_like_short_ones(spark):
    rows = spark.range(1500).select(F.lit("https://github.com/o/r").alias("repo_url"), F.lit(1).cast("long").alias("contributions"))
    got = activity.contributor_concentration(rows).first()
    assert (got.contributors_all_time, got.top_contributor_share_all_time) == (1500, 0.0007)


def test_nan_is_written_as_null_at_every_level(spark, tmp_path):
    df = spark.sql("select double('nan') a, struct(double('nan') as b, 1.5D as c) s, array(double('nan'), 2D) l, "
                   "array(struct(double('nan') as d)) deep, map('k', double('nan')) m, cast(null as struct<x: double>) n")
    sinks.write_json_dataset(df, str(tmp_path / "out"))
    got = json.loads(spark.read.text(str(tmp_path / "out" / "data")).first().value)
    assert got == {"a": None, "s": {"b": None, "c": 1.5}, "l": [None, 2.0], "deep": [{"d": None}], "m": {"k": None}, "n": None}
    assert math.isnan(df.first().a)


@pytest.fixture
def landed(spark, job, tmp_path):
    """The job above with the few landed tables that a run reads besides its staged ones, and a folder for its output."""
    payloads = _pypi(spark, {"c": {"version": "1"}})
    job.t._cache["landed_payloads"] = payloads
    for name, df in {
        "commit_activity": "last_commit_date date, commits_last_365d long, unique_contributors_last_365d long, top_contributor_share_365d double",
        "contributor_concentration": "top_contributor_share_all_time double, contributors_all_time long",
        "release_cadence": "releases_last_365d long, releases_prior_365d long, latest_release_tag string, latest_release_date date",
        "issue_responsiveness": "issues_opened_last_180d long, median_time_to_first_response_days double",
    }.items():
        setattr(job, name, spark.createDataFrame([("https://github.com/o/r",)], "repo_url string").select(
            "repo_url", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in df.split(", ")]))
    job.universe = spark.createDataFrame(
        [("npm", 1, "a", 5, "fresh")], "ecosystem string, position int, name string, dependent_count long, source string")
    return job, str(tmp_path / "published")


def _published(spark, root):
    return {r.package_name: r.risk_score for r in spark.read.parquet(f"{root}/marts/package_scores").collect()}


def test_a_failing_week_leaves_the_published_one_as_it_was(spark, landed):
    job, root = landed
    assert {r.area for r in run.run_week(job, root).collect()} == {"marts"}
    before = _published(spark, root)
    assert before == {s[1]: s[4] for s in SCORES}

    for cached in ("gate", "scores", "findings", "coverage", "leaderboard", "details", "summary"):
        job.__dict__.pop(cached, None)
    job.scores_unrounded = job.scores_unrounded.withColumn("risk_score", F.lit(20.0))
    job.blocking = spark.createDataFrame([("deps_dev",)], "source_name string")
    assert {r.area for r in run.run_week(job, root).collect()} == {"blocked"}
    assert _published(spark, root) == before
    verdict = spark.read.parquet(f"{root}/gate").collect()
    assert {(r.published, r.failure, r.violations) for r in verdict} == {
        (False, "package_scores:flagged_risk_below_30", 3), (False, "blocking:deps_dev", 1)}


def test_a_package_in_another_state_than_listed_fails(spark, job):
    columns = "ecosystem string, package_name string, expected_state string, expected_flagged boolean"
    good = spark.createDataFrame([("npm", "a", "flagged", True), ("npm", "calm", "eligible_not_flagged", None)], columns)
    checks.fail_on_disagreement(checks.known_state_check(good, job.scores, job.packages))
    bad = spark.createDataFrame([("npm", "a", "flagged", True), ("npm", "calm", "excluded_too_new", None)], columns)
    with pytest.raises(ValueError, match="1 packages aren't in their expected state: npm calm"):
        checks.fail_on_disagreement(checks.known_state_check(bad, job.scores, job.packages))


def test_contract_rules_hold_at_every_level(spark):
    ddl = "n int, s struct<status: string not null, parts: array<struct<contribution: double not null, count: bigint>>>"
    rows = [(1, ("ok", [(5.0, 1), (100.0, None)])), (None, None), (-1, ("ok", None)), (2, (None, [(None, -1)])), (3, ("OK", [(1.0, 0), (101.0, -2)]))]
    df = spark.createDataFrame(rows, ddl.replace(" not null", ""))
    got = {r.check_name: r.violations for r in check_document(df, "doc", ddl).collect()}
    assert got == {"schema_matches": 0, "non_negative:n": 1, "required:s.status": 1, "enum:s.status": 1, "required:s.parts.contribution": 1,
                   "range:s.parts.contribution": 1, "non_negative:s.parts.count": 2}
    assert [tuple(r) for r in check_document(df.drop("n"), "doc", ddl).collect()] == [("doc", "schema_matches", 1)]
