"""Hand-computed cases for the operators, on small rows built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraglens.config import DEFAULT_CONFIG
from fraglens.functions import canonical_repo_url, iso_week_label, normalize_package_name, package_slug, ramp
from fraglens.operators import activity, health, scoring, universe

T = DEFAULT_CONFIG.snapshot_week
TS = dt.datetime(2026, 4, 20)


def test_ramp_values(spark):
    df = spark.createDataFrame([(v,) for v in (10.0, 30.0, 197.5, 365.0, 9999.0, None)], "x double")
    got = [r[0] for r in df.select(ramp("x", 30, 365)).collect()]
    assert got[:2] == [0.0, 0.0] and abs(got[2] - 50.0) < 1e-9 and got[3:] == [100.0, 100.0, 0.0]


def test_canonical_repo_urls(spark):
    raw = [
        "git+https://github.com/Owner/Repo.git",
        "https://github.com/owner/repo/issues",
        "https://github.com/owner/other#readme",
        "  HTTPS://GITHUB.COM/OWNER/OTHER  ",
        "git@github.com:someone/thing.git",
        "https://gitlab.com/owner/repo",
        "",
        "github:owner/repo",
    ]
    df = spark.createDataFrame([(r,) for r in raw], "u string").select(canonical_repo_url("u").alias("c"))
    got = [r.c for r in df.collect()]
    assert got == [
        "https://github.com/owner/repo",
        "https://github.com/owner/repo",
        "https://github.com/owner/other",
        "https://github.com/owner/other",
        "https://github.com/someone/thing",
        None,
        None,
        None,
    ]
    again = df.where("c IS NOT NULL").select(canonical_repo_url("c").alias("c2"), "c").collect()
    assert all(r.c == r.c2 for r in again)


def test_repository_url_endings(spark):
    expected = {
        "github.com/o/r.git.git": "https://github.com/o/r",
        "github.com/o/r.git?x=a/b#c": "https://github.com/o/r",
        "github.com/o/r.gitx/tree\n": "https://github.com/o/r.gitx",
        "github.com/ o/r ": "https://github.com/o/r",
        "github.com/o/.git": None,
        "github.com/o/r\n": None,
        "github.com/o /r": None,
        "github.com/o": None,
        "github.com.example/o/r github.com/o/r": None,
    }
    df = spark.createDataFrame([(u,) for u in expected], "u string").select("u", canonical_repo_url("u").alias("c"))
    assert {r.u: r.c for r in df.collect()} == expected


def test_package_keys_and_links(spark):
    df = spark.createDataFrame(
        [("PyPI ", " Foo__Bar.baz "), ("npm", "@Types/Node"), ("pypi", "a-._b")], "e string, n string"
    )
    norm = df.select(normalize_package_name("n", "e").alias("n")).collect()
    assert [r.n for r in norm] == ["foo-bar-baz", "@types/node", "a-b"]
    twice = df.select(normalize_package_name(normalize_package_name("n", "e"), "e").alias("n")).collect()
    assert twice == norm
    slug = spark.createDataFrame([("npm", "@types/node"), ("pypi", "a b")], "e string, n string")
    assert [r[0] for r in slug.select(package_slug("e", "n")).collect()] == ["npm-types__node", "pypi-a-b"]


def test_iso_week_label(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2026, 4, 20),)], "d date")
    assert [r[0] for r in df.select(iso_week_label("d")).collect()] == ["2025-W01", "2026-W17"]


def _commits(spark, rows):
    schema = ("repo_url string, sha string, author_login string, author_email string, author_name string, "
              "authored_at timestamp, committed_at timestamp, message string")
    return spark.createDataFrame(rows, schema)


def test_commit_activity_cap_and_shares(spark):
    day = TS - dt.timedelta(days=10)
    rows = [("https://github.com/o/capped", f"s{i}", f"u{i % 7}", None, None, day, None, "m") for i in range(400)]
    rows += [
        ("https://github.com/o/r", "a", "alice", None, None, day, None, "m"),
        ("https://github.com/o/r", "b", "alice", None, None, day, None, "m"),
        ("https://github.com/o/r", "c", None, None, None, day, None, "m"),  # unattributed, still counted
        ("https://github.com/o/r", "c", None, None, None, day, None, "m"),  # repeated copy
        ("https://github.com/o/old", "x", "bob", None, None, TS - dt.timedelta(days=400), None, "m"),
        ("https://github.com/o/r", "late", "carol", None, None, TS, None, "m"),
    ]
    log = _commits(spark, rows)
    capped = {r.repo_url: r for r in activity.commit_activity(log, T, 365, cap=400).collect()}
    assert capped["https://github.com/o/capped"][2:] == (400, 0, None)
    got = {r.repo_url: r for r in activity.commit_activity(log, T).collect()}
    r = got["https://github.com/o/r"]
    assert (r.commits_last_365d, r.unique_contributors_last_365d, r.top_contributor_share_365d) == (3, 1, 0.6667)
    old = got["https://github.com/o/old"]
    assert (old.last_commit_date, old.commits_last_365d, old.top_contributor_share_365d) == (None, 0, None)


def test_contributor_concentration(spark):
    rows = [("https://github.com/o/a", "x", 70), ("https://github.com/o/a", "y", 30),
            ("https://github.com/o/b", "z", 0), ("https://github.com/o/b", None, None)]
    df = spark.createDataFrame(rows, "repo_url string, contributor string, contributions long")
    got = {r.repo_url: (r.top_contributor_share_all_time, r.contributors_all_time)
           for r in activity.contributor_concentration(df).collect()}
    assert got == {"https://github.com/o/a": (0.7, 2), "https://github.com/o/b": (None, 0)}


def test_issue_filters_and_first_response(spark):
    created = TS - dt.timedelta(days=5)
    issues = spark.createDataFrame(
        [
            ("https://github.com/o/r", 1, created, "owner1", "User", "OWNER", False, "t"),
            ("https://github.com/o/r", 2, created, "helper[bot]", "Bot", "NONE", False, "t"),
            ("https://github.com/o/r", 3, created, "outsider", "User", "none", False, "t"),
            ("https://github.com/o/r", 4, created, "outsider", "User", None, True, "t"),
        ],
        "repo_url string, number long, created_at timestamp, user_login string, user_type string, "
        "author_association string, is_pull_request boolean, title string",
    )
    eligible = activity.eligible_issues(issues, T)
    assert [r.number for r in eligible.collect()] == [3]
    comments = spark.createDataFrame(
        [
            (1, "https://github.com/o/r", 3, created + dt.timedelta(days=1), "someone", "User", "NONE", "b"),
            (2, "https://github.com/o/r", 3, created + dt.timedelta(days=2), "ci[bot]", "User", "MEMBER", "b"),
            (3, "https://github.com/o/r", 3, created + dt.timedelta(days=3.5), "maint", "User", "member", "b"),
            (4, "https://github.com/o/r", 3, created + dt.timedelta(days=0.5), "outsider", "User", "OWNER", "b"),
        ],
        "comment_id long, repo_url string, number long, created_at timestamp, user_login string, user_type string, "
        "author_association string, body string",
    )
    resp = activity.first_maintainer_response(eligible, comments, T).collect()
    assert len(resp) == 1 and abs(resp[0].response_days - 3.5) < 1e-9
    agg = activity.issue_responsiveness(issues, eligible, activity.first_maintainer_response(eligible, comments, T))
    row = agg.collect()[0]
    assert (row.issues_opened_last_180d, row.median_time_to_first_response_days) == (1, 3.5)


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 3.0), ("a", 10.0), ("b", 2.0), ("b", 5.0),
                                ("b", 9.0), ("c", None)], "k string, v double")
    got = {r.k: r.m for r in activity.exact_median(df, ["k"], "v", "m").collect()}
    assert got == {"a": 3.0, "b": 5.0}


def test_ingest_status_rules(spark):
    def outcomes(source, n, usable, raised, emitted=None, truncated=0):
        emitted = n if emitted is None else emitted
        return [(source, f"t{i}", i < emitted, i < usable, i < raised, i < truncated, TS) for i in range(n)]

    rows = (outcomes("a", 100, 80, 0) + outcomes("b", 100, 95, 2) + outcomes("c", 152, 0, 0)
            + outcomes("d", 100, 95, 10) + outcomes("e", 10, 10, 0, emitted=0) + outcomes("f", 50, 50, 0, truncated=1))
    df = spark.createDataFrame(rows, "source_name string, target string, emitted boolean, usable boolean, "
                                     "raised boolean, truncated boolean, recorded_at timestamp")
    got = {r.source_name: (r.status, r.failure_count) for r in health.ingest_status(df).collect()}
    assert got == {"a": ("degraded", 1), "b": ("ok", 0), "c": ("degraded", 1), "d": ("degraded", 1),
                   "e": ("failed", 1), "f": ("degraded", 1)}


def test_universe_overlap_gate(spark):
    def lst(names, eco="npm"):
        return spark.createDataFrame([(eco, i + 1, n, None) for i, n in enumerate(names)],
                                     "ecosystem string, position int, name string, dependent_count long")

    o = universe.universe_overlap(lst(["a", "b", "c", "d"]), lst(["a", "b", "x"]), "npm").collect()[0]
    assert (o.previous_count, o.kept_count, o.overlap, o.accepted) == (4, 2, 0.5, False)
    prev = lst([f"p{i}" for i in range(100)])
    fresh = lst([f"p{i}" for i in range(99)] + ["new"])
    ov = universe.universe_overlap(prev, fresh, "npm")
    chosen = universe.gate_universe(prev, fresh, ov).collect()
    assert {r.source for r in chosen} == {"fresh"} and len(chosen) == 100
    fresh0 = lst([f"q{i}" for i in range(100)])
    chosen = universe.gate_universe(prev, fresh0, universe.universe_overlap(prev, fresh0, "npm")).collect()
    assert {r.source for r in chosen} == {"previous"} and len(chosen) == 100
    empty = universe.universe_overlap(lst([]).limit(0), fresh0, "npm").collect()[0]
    assert (empty.overlap, empty.accepted) == (1.0, True)


def test_cohort_percentile_ties_nulls_and_lone(spark):
    df = spark.createDataFrame(
        [("npm", "a", 1.0), ("npm", "b", 1.0), ("npm", "c", 2.0), ("npm", "d", None), ("npm", "e", 5.0),
         ("pypi", "z", 3.0)],
        "ecosystem string, package_name string, v double",
    )
    got = {r.package_name: r.p for r in scoring.cohort_percentile(df, "v", "p").collect()}
    assert got == {"a": 0.0, "b": 0.0, "c": pytest.approx(200 / 3), "d": None, "e": 100.0, "z": 0.0}


def test_importance_weighted_mean(spark):
    df = spark.createDataFrame([("npm", "a", None, 100.0, 0.0), ("npm", "b", None, None, None)],
                               "ecosystem string, package_name string, reach_percentile double, "
                               "downloads_percentile double, exposure_percentile double")
    got = {r.package_name: r.importance_score for r in scoring.importance_scores(df, DEFAULT_CONFIG).collect()}
    assert abs(got["a"] - 62.5) < 1e-9 and got["b"] == 0.0


def _tier_inputs(spark, risks_and_signals, bucket="high", u=0, c=0, reduced=False, pct=90.0):
    rows = [(f"p{i}", r, s) for i, (r, s) in enumerate(risks_and_signals)]
    imp = spark.createDataFrame([("npm", n, 100.0, pct) for n, _, _ in rows],
                                "ecosystem string, package_name string, importance_score double, "
                                "importance_percentile_within_eligible double")
    sig_cols = ["release_recency", "commit_recency", "release_cadence_decay", "issue_responsiveness",
                "all_time_contribution_concentration", "recent_commit_concentration_365d", "openssf_scorecard"]
    frag = spark.createDataFrame([("npm", n, risk, *s) for n, risk, s in rows],
                                 "ecosystem string, package_name string, fragility_score double, "
                                 + ", ".join(f"{c} double" for c in sig_cols))
    mapping = spark.createDataFrame([("npm", n, bucket) for n, _, _ in rows],
                                    "ecosystem string, package_name string, mapping_bucket string")
    elig = spark.createDataFrame([("npm", n, True, None, reduced) for n, _, _ in rows],
                                 "ecosystem string, package_name string, is_eligible boolean, "
                                 "exclusion_reason string, is_reduced_confidence_age boolean")
    h = spark.createDataFrame([(u, c)], "unhealthy_sources long, critical_unhealthy_sources long")
    reg = spark.createDataFrame([("npm", n) for n, _, _ in rows], "ecosystem string, package_name string")
    return reg, imp, frag, mapping, elig, h


def test_tier_boundaries(spark):
    risks = [14.9, 15.0, 25.0, 29.9, 30.0, 49.9, 50.0]
    _, imp, frag, mapping, elig, h = _tier_inputs(spark, [(r, (0.0,) * 7) for r in risks])
    tiers = scoring.risk_tiers(imp, frag, mapping, elig, h, DEFAULT_CONFIG).orderBy("risk_score").collect()
    assert [t.severity_tier for t in tiers] == ["Stable", "Watch", "Elevated", "Elevated", "High", "High", "Critical"]
    assert all(t.confidence == "high" for t in tiers)


@pytest.mark.parametrize("u,c,bucket,reduced,expected", [
    (0, 0, "high", False, "high"), (0, 0, "high", True, "medium"), (1, 0, "high", False, "medium"),
    (2, 0, "high", False, "low"), (1, 1, "high", False, "low"), (0, 0, "medium", False, "medium"),
    (0, 0, "low", False, "low"),
])
def test_confidence(spark, u, c, bucket, reduced, expected):
    _, imp, frag, mapping, elig, h = _tier_inputs(spark, [(60.0, (0.0,) * 7)], bucket, u, c, reduced)
    t = scoring.risk_tiers(imp, frag, mapping, elig, h, DEFAULT_CONFIG).collect()[0]
    assert t.confidence == expected and (t.severity_tier == "Unrated") == (expected == "low")


def test_flag_gate_reasons(spark):
    only_release = (100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    release_and_commit = (100.0, 100.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    reg, imp, frag, mapping, elig, h = _tier_inputs(spark, [(60.0, only_release), (60.0, release_and_commit)])
    tiers = scoring.risk_tiers(imp, frag, mapping, elig, h, DEFAULT_CONFIG)
    flags = {r.package_name: (r.flagged, r.flag_reason)
             for r in scoring.flag_decisions(reg, elig, tiers, imp, DEFAULT_CONFIG).collect()}
    assert flags == {"p0": (False, "insufficient_fragility_signals"), "p1": (True, None)}
    reg, imp, frag, mapping, elig, h = _tier_inputs(spark, [(60.0, release_and_commit)], pct=74.9)
    tiers = scoring.risk_tiers(imp, frag, mapping, elig, h, DEFAULT_CONFIG)
    r = scoring.flag_decisions(reg, elig, tiers, imp, DEFAULT_CONFIG).collect()[0]
    assert (r.flagged, r.flag_reason) == (False, "importance_below_gate")


def test_fragility_worked_example(spark):
    """Signals 100, 100, 100, 54.2169, 96.6667, 96.6667, 65 weigh to 89.1325."""
    sig = (100.0, 100.0, 100.0, 54.2169, 96.6667, 96.6667, 65.0)
    w = DEFAULT_CONFIG.fragility_weights
    assert abs(sum(a * b for a, b in zip(sig, w)) - 89.1325) < 1e-3
    assert abs(96.0526 * 89.1325 / 100 - 85.6141) < 1e-3
    df = spark.createDataFrame([(None,), (3.5,), (-1.0,), (12.0,)], "score double")
    got = [r[0] for r in df.select(
        F.when(F.col("score").isNull(), 0.0).otherwise(F.least(F.lit(100.0), F.greatest(F.lit(0.0), 100 - 10 * F.col("score"))))
    ).collect()]
    assert got == [0.0, 65.0, 100.0, 0.0]
