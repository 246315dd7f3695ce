"""Parsing rules and impact roll-ups on small rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

from pyspark.sql import functions as F

from fraglens.config import CRITICAL_SOURCES, DEFAULT_CONFIG, EXPECTED_SOURCES
from fraglens.operators import analysis, extract, health, impact, universe
from fraglens.plans import queries, run
from fraglens.plans.weekly import WeeklyJob
from fraglens.sources.payloads import is_json_object
from tests.conftest import data_dir

T = dt.date(2026, 4, 20)
FETCH = "source_name string, target string, fetch_id long, fetched_at timestamp, outcome string, payload string"


def _fetches(spark, source, docs):
    at = dt.datetime(2026, 4, 19)
    return spark.createDataFrame([(source, t, i, at, "ok", json.dumps(d)) for i, (t, d) in enumerate(docs)], FETCH)


def test_only_one_whole_object_is_a_json_object(spark):
    whole = ['{"a":1}', ' \n{"a":{"b":[1]}} ', "{}"]
    broken = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}}', '{"a":1}]', '{"a":1},"b":2', '{"a":', "[1]", "1",
              "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(whole + broken)], "i int, payload string")
    got = [r.ok for r in df.select("i", is_json_object().alias("ok")).orderBy("i").collect()]
    assert got == [True] * len(whole) + [False] * len(broken)


def test_deprecated_keeps_its_json_type(spark):
    values = ["false", "0", " ", "use another", True, "", False, 0, None, {}]
    docs = [(f"p{i}", {"versions": {"1": {"deprecated": v}}}) for i, v in enumerate(values)]
    docs += [("top", {"deprecated": "0", "versions": {"1": {}}}), ("absent", {"versions": {"1": {}}})]
    got = {r.package_name: r.is_deprecated for r in extract.npm_package_extract(_fetches(spark, "npm_registry", docs)).collect()}
    assert [got[f"p{i}"] for i in range(len(values))] == [True] * 5 + [False] * 5
    assert got["top"] and not got["absent"]


def test_only_text_and_named_objects_are_list_entries(spark):
    entries = ["a", 123, True, None, {"name": "b", "dependent_count": 4}, {"dependent_count": 1}, ["c"], "{d"]
    latest = _fetches(spark, "universe_list", [("npm", {"packages": entries})])
    got = [(r.position, r.name, r.dependent_count) for r in universe.universe_list_read(latest, "npm").orderBy("position").collect()]
    assert got == [(1, "a", None), (2, "b", 4), (3, "{d", None)]


def test_telemetry_line_with_trailing_text_is_skipped(spark):
    line = '{"source_name": "osv", "status": "ok"}'
    log = spark.createDataFrame([(1, T, line), (2, T, line + " x"), (3, T, "")], "seq long, week date, line string")
    assert [r.seq for r in health.health_log_read(log, T).collect()] == [1]


def test_authors_for_half_of_the_commits(spark):
    repos = {"https://github.com/a/one": [5, 3, 1, 1], "https://github.com/a/two": [4, 3, 2, 1],
             "https://github.com/a/even": [1] * 7}
    rows = [
        (url, f"{a}-{c}", f"author{a}", None, None, dt.datetime(2026, 4, 1), None, "m")
        for url, counts in repos.items() for a, n in enumerate(counts) for c in range(n)
    ]
    schema = ("repo_url string, sha string, author_login string, author_email string, author_name string, "
              "authored_at timestamp, committed_at timestamp, message string")
    commits = spark.createDataFrame(rows + rows[:3], schema)
    registry = spark.createDataFrame([("https://github.com/a/two",)] * 2 + [(None,)], "repository_url string")
    got = {r.repo_url[-3:]: tuple(r)[1:] for r in impact.maintenance_depth(commits, registry, T).collect()}
    assert got == {"one": (10, 4, 1, 0), "two": (10, 4, 2, 2), "ven": (7, 7, 4, 0)}


def test_source_gaps_count_packages_without_a_usable_fetch(spark):
    url = "https://github.com/o/r"
    importance = spark.createDataFrame(
        [("npm", "a", 10.0), ("npm", "b", 20.0), ("pypi", "c-d", 40.0)],
        "ecosystem string, package_name string, importance_score double")
    registry = importance.select("ecosystem", "package_name", F.lit(url).alias("repository_url"))
    outcomes = spark.createDataFrame(
        [("npm_registry", " A", True), ("npm_registry", "a", False), ("osv", "C_d", True), ("github_repos", url.upper(), True)],
        "source_name string, target string, usable boolean")
    status = spark.createDataFrame([(s, "ok") for s in EXPECTED_SOURCES], "source_name string, status string")
    gaps = impact.source_gap_impact(outcomes, registry, importance, status, EXPECTED_SOURCES, CRITICAL_SOURCES)
    got = {r.source_name: (r.expected, r.missing, r.missing_importance) for r in gaps.collect()}
    assert got["npm_registry"] == (2, 1, 20.0) and got["pypi_registry"] == (1, 1, 40.0)
    assert got["osv"] == (3, 2, 30.0) and got["github_repos"] == (3, 0, 0.0) and got["github_issues"] == (3, 3, 70.0)
    assert len(got) == len(EXPECTED_SOURCES)


def test_unmapped_packages_are_all_scored(spark):
    tables = data_dir("odd")
    excluded = queries.unmappable_exclusions(spark, tables).select("ecosystem", "package_name")
    scored = queries.unmapped_importance(spark, tables)
    assert scored.count() == excluded.count() > 0
    assert scored.join(excluded, ["ecosystem", "package_name"], "left_anti").isEmpty()
    assert scored.where("importance_percentile < 0 or importance_percentile > 100 or importance_score is null").isEmpty()


def test_tier_changes_skip_weeks_of_another_methodology(spark):
    weeks = [T - dt.timedelta(days=7 * i) for i in range(4)]
    rows = [("2", weeks[0], "a", "High"), ("2", weeks[0], "b", "Watch"), ("2", weeks[0], "new", "Watch"),
            ("1", weeks[1], "a", "Stable"), ("1", weeks[1], "b", "Stable"),
            ("2", weeks[2], "a", "Watch"), ("2", weeks[2], "b", "Watch"), ("2", weeks[3], "b", "High")]
    history = spark.createDataFrame(
        rows + rows[:1], "methodology_version string, snapshot_week date, package_name string, severity_tier string"
    ).select("*", F.lit("npm").alias("ecosystem"), F.lit(1.0).alias("risk_score"))
    got = [(r.package_name, r.previous_week, r.previous_tier, r.severity_tier) for r in analysis.tier_changes(history, T).collect()]
    assert got == [("a", weeks[2], "Watch", "High")]
    assert analysis.tier_changes(history.where(F.col("snapshot_week") == T), T).isEmpty()


def test_backfilled_weeks_are_scored_and_stored_apart(spark):
    tables = data_dir("odd")
    scores = queries.snapshot_backfill(spark, tables)
    weeks = [r.snapshot_week for r in scores.select("snapshot_week").distinct().orderBy("snapshot_week").collect()]
    assert weeks == [T - dt.timedelta(days=14), T - dt.timedelta(days=7), T]
    # the landed edges end before the anchor, so its week equals a run in which source health lowers no confidence
    direct = WeeklyJob(spark, tables, replace(DEFAULT_CONFIG, mode="fixture")).scores
    newest = scores.where(F.col("snapshot_week") == T)
    assert newest.count() == direct.count() > 0
    assert newest.exceptAll(direct).isEmpty()


def test_malformed_payloads_are_quarantined_and_counted(spark, tmp_path):
    job = WeeklyJob(spark, data_dir("odd"))
    run.store_payload_audit(job, str(tmp_path))
    audit = queries.landed_payload_audit(spark, data_dir("odd"))
    kept = spark.read.parquet(f"{tmp_path}/quarantine/payloads")
    malformed = audit.where("status = 'malformed'").select("fetch_id")
    assert kept.count() == malformed.count() > 0
    assert kept.select("fetch_id").exceptAll(malformed).isEmpty()
    counts = spark.read.parquet(f"{tmp_path}/marts/payload_audit")
    assert {r.snapshot_week for r in counts.collect()} == {T}
    assert counts.agg(F.sum("fetches")).first()[0] == audit.count()
