"""Jobs over several weeks on small hand-made tables: tracked lists, publication, tiers, and rankings that skip most names."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from fraglens.operators import tiers, universe
from fraglens.plans import history
from fraglens.plans.weekly import WeeklyJob
from fraglens.sources import seeds
from fraglens.sources.tables import SEED_LAYOUTS, TABLE_SCHEMAS
from tests.conftest import data_dir

D = [dt.date(2026, 4, d) for d in (6, 13, 20)]
EDGES = "snapshot_at timestamp, system string, name string, dependent_name string, minimum_depth int"


def _edges(spark, used: dict[tuple[dt.date, str], dict[str, int]]):
    """Each named package is used by as many others as given."""
    rows = [(dt.datetime.combine(day, dt.time(9)), system, name, f"user{i}", 1)
            for (day, system), names in used.items() for name, n in names.items() for i in range(n)]
    return spark.createDataFrame(rows, EDGES)


def test_ranking_counts_few_names_exactly(spark, monkeypatch):
    pick = random.Random(1)
    rows = [("NPM", f"p{i}", f"u{pick.randrange(60)}", 1) for i in range(200) for _ in range(pick.choice([1, 2, 3, 90]) if i < 40 else 2)]
    rows += [("NPM", "often", "u1", 1)] * 500 + [("NPM", None, "u1", 1), ("NPM", "p1", "far", 2)]
    edges = spark.createDataFrame(rows, "system string, name string, dependent_name string, minimum_depth int")
    users = {}
    for _, name, user, depth in rows:
        if name and depth == 1:
            users.setdefault(name, set()).add(user)
    expected = sorted(users, key=lambda n: (-len(users[n]), n))
    stored = {}
    keep = universe.RunStore.materialize
    monkeypatch.setattr(universe.RunStore, "materialize", lambda self, df, name: stored.setdefault(name, keep(self, df, name)))
    got = [(r.name, r.dependent_count) for r in universe.top_dependents(edges, ["system"], 5).orderBy("position").collect()]
    assert got == [(n, len(users[n])) for n in expected[:5]]
    assert stored["bounds"].count() == 201 and stored["first"].count() + stored["others"].count() < 60
    stored.clear()
    everything = universe.top_dependents(edges, ["system"], 10_000).orderBy("position")
    assert [r.name for r in everything.collect()] == expected


def test_each_refresh_is_judged_against_the_stored_list(spark, tmp_path):
    names = {f"n{i:02}": 30 - i for i in range(20)}
    swapped = {**{k: v for k, v in names.items() if k != "n19"}, "new": 40}
    other = {f"x{i}": 9 for i in range(20)}
    edges = _edges(spark, {(D[0], "NPM"): names, (D[1], "NPM"): other, (D[2], "NPM"): swapped, (D[2], "PYPI"): {"a": 2, "b": 1}})
    landed = spark.createDataFrame(
        [(1, "universe_list", "npm", dt.datetime(2026, 4, 1), "ok", json.dumps({"packages": ["n00", {"name": "n01", "dependent_count": 7}]})),
         (2, "universe_list", "pypi", dt.datetime(2026, 4, 1), "ok", json.dumps({"packages": ["a", "gone"]}))],
        TABLE_SCHEMAS["landed_payloads"])
    rows = history.universe_runs(edges, landed, str(tmp_path / "lists"), 20, 0.95).collect()
    def listed(day, ecosystem):
        found = sorted((r for r in rows if (r.snapshot_day, r.ecosystem) == (day, ecosystem)), key=lambda r: r.position)
        return [r.name for r in found], {r.overlap for r in found}, {r.refreshed_on for r in found}
    assert listed(D[0], "npm") == (list(names), {1.0}, {D[0]})
    assert listed(D[1], "npm") == (list(names), {0.0}, {D[0]})  # nothing kept, so the stored list stays
    assert listed(D[2], "npm") == (["new", *list(names)[:19]], {0.95}, {D[2]})
    assert listed(D[2], "pypi") == (["a", "gone"], {0.5}, {None})


SCORE = ("0.5.0", 50.0, 40.0, 20.0, "Watch", False, "high", 80.0, 2, 1)


def _scores(spark, weeks):
    """Per week: how many packages each ecosystem has, and columns that differ from an unremarkable score."""
    columns = ["methodology_version", "importance_score", "fragility_score", "risk_score", "severity_tier", "flagged", "confidence",
               "importance_percentile_within_eligible", "signals_above_threshold", "non_paired_signals_above_threshold"]
    rows = [{"snapshot_week": week, "ecosystem": e, "package_name": f"p{i}", **dict(zip(columns, SCORE)), **(changed if i == 0 else {})}
            for week, n, changed in weeks for e in ("npm", "pypi") for i in range(n)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["stored_scores"])


def test_a_failing_week_is_never_served(spark, tmp_path):
    flagged = {"flagged": True, "risk_score": 35.0, "severity_tier": "High"}
    weeks = [dt.date(2026, 3, 23) + dt.timedelta(days=7 * i) for i in range(5)]
    scores = _scores(spark, [(weeks[0], 49, {}), (weeks[1], 50, flagged), (weeks[2], 50, {**flagged, "confidence": "low"}),
                             (weeks[3], 51, {}), (weeks[4], 50, {})])
    scores = scores.unionByName(scores.where(F.col("snapshot_week") == weeks[1]))  # repeated rows count once
    healthy = {"status": "ok", "stale": False, "failure_count": 0, "row_count": 5}
    sources = ("npm_registry", "pypi_registry", "deps_dev", "github_repos")
    lines = [(i * 10 + j, week, json.dumps({"source_name": s, **healthy, **({"status": "failed"} if i == 3 and j == 0 else {})}))
             for i, week in enumerate(weeks) for j, s in enumerate(sources)]
    log = spark.createDataFrame(lines, TABLE_SCHEMAS["health_log"])
    got = [tuple(r)[1:] for r in history.publication_replay(scores, log, str(tmp_path)).orderBy("snapshot_week").collect()]
    assert got == [
        (0, 0, 2, False, None, 0), (0, 0, 0, True, weeks[1], 2), (0, 2, 0, False, weeks[1], 2), (1, 0, 0, False, weeks[1], 2),
        (0, 0, 0, True, weeks[4], 0)]
    assert spark.read.parquet(str(tmp_path / "failures")).groupBy("snapshot_week").count().count() == 3
    assert {r.snapshot_week for r in spark.read.parquet(str(tmp_path / "scores")).collect()} == {weeks[4]}


def test_tiers_of_two_weeks_from_stretches(spark):
    week = lambda i: dt.date(2026, 1, 5) + dt.timedelta(days=7 * i)
    tier = {"a": "WWHHW", "b": "WW.WW", "c": "..HH."}
    rows = [(week(i), "v1", "npm", name, t) for name, seen in tier.items() for i, t in enumerate(seen) if t != "."]
    rows += [(week(i), "v2", "npm", "a", "W") for i in (0, 2, 7)]
    scores = spark.createDataFrame(rows + rows[:3], "snapshot_week date, methodology_version string, ecosystem string, package_name string, severity_tier string")
    stretches = tiers.tier_stretches(scores).cache()
    got = {(r.methodology_version, r.package_name, r.from_week, r.to_week, r.severity_tier, r.weeks) for r in stretches.collect()}
    assert got == {
        ("v1", "a", week(0), week(1), "W", 2), ("v1", "a", week(2), week(3), "H", 2), ("v1", "a", week(4), week(4), "W", 1),
        ("v1", "b", week(0), week(1), "W", 2), ("v1", "b", week(3), week(4), "W", 2), ("v1", "c", week(2), week(3), "H", 2),
        ("v2", "a", week(0), week(7), "W", 3)}
    moved = [(r.package_name, r.earlier_tier, r.severity_tier) for r in tiers.changes_between(stretches, week(0), week(3)).collect()]
    assert moved == [("a", "W", "H")]


def test_seed_files_of_both_layouts_in_one_folder(spark, tmp_path):
    odd = 'https://github.com/o/"a",\nb'
    quoted = '"' + odd.replace('"', '""') + '"'
    (tmp_path / "new.csv").write_text(
        "repo_url,commits_last_365d,last_commit_date,unique_contributors_last_365d,top_contributor_share_365d\n" + quoted + ",5,2026-01-02,2,0.6\nx,,,,\n")
    (tmp_path / "people.csv").write_text(f"repo_url,top_contributor_share_all_time,contributors_all_time\n{quoted},0.7,9\n")
    (tmp_path / "old.csv").write_text("repo_url,last_commit_date,commits_last_365d\ny,2025-12-31,3\n")
    (tmp_path / "old-people.csv").write_text("repo_url,top_contributor_share_365d,contributors_last_365d\ny,0.25,4\n")
    (tmp_path / "notes.csv").write_text("author,remark\nme,none\n")
    got = {r.repo_url: tuple(r)[1:] for r in seeds.load_signals(spark, str(tmp_path)).collect()}
    assert got == {
        odd: ("current", dt.date(2026, 1, 2), 5, 0.6, 2, 0.7, 9), "x": ("current", None, 0, None, 0, None, 0),
        "y": ("older", dt.date(2025, 12, 31), 3, 0.25, 4, 0.25, 4)}
    only = seeds.seed_files(spark, str(tmp_path / "old.csv"), SEED_LAYOUTS)
    assert only["commits", "current"].count() == 0 and only["commits", "older"].count() == 1


def test_weeks_share_the_extracted_packages(spark):
    job = WeeklyJob(spark, data_dir("odd"))
    for past in job.for_weeks(D[1:]):
        assert past.npm_packages is job.npm_packages and past.pypi_records is job.pypi_records


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_weeks_take_their_own_snapshot_from_one_ranking(spark, monkeypatch):
    """Made-up edges: none before the first week, one snapshot that two weeks share, and one whose names nobody uses directly."""
    days = {D[0]: {"a": 3, "b": 2, "c": 2}, D[0] + dt.timedelta(days=2): {"b": 4, "c": 1}, D[2]: {"d": 1}}
    edges = _edges(spark, {(day, system): names for day, names in days.items() for system in ("NPM", "PYPI", "GO")})
    unused = spark.createDataFrame([(dt.datetime.combine(D[2] + dt.timedelta(days=3), dt.time()), "NPM", "e", "user", 2)], EDGES)
    weeks = [D[0] + dt.timedelta(days=7 * i) for i in range(4)]
    job, ranked, top = WeeklyJob(spark, data_dir("odd")), [], universe.top_dependents
    job.t._cache["dependency_edges"] = edges.unionByName(unused)
    monkeypatch.setattr(universe, "top_dependents", lambda *given: ranked.append(given) or top(*given))
    past = job.for_weeks(weeks)
    lists = [_rows(p.fresh_lists) for p in past]
    assert len(ranked) == 1
    assert lists == [_rows(universe.fresh_lists(p.edges, p.cfg.universe_size)) for p in past]
    assert [len(x) for x in lists] == [0, 4, 4, 0]


def test_weeks_share_what_has_no_history(spark):
    job = WeeklyJob(spark, data_dir("odd"))
    past = job.for_weeks(D)
    for p in past:
        assert p.vulns is past[0].vulns and p.targets is past[0].targets
        own = WeeklyJob(spark, data_dir("odd"), p.cfg)
        own.latest, own.npm_packages, own.pypi_records = job.latest, job.npm_packages, job.pypi_records
        for name in ("registry", "targets", "vulns", "source_health", "rollup"):
            assert _rows(getattr(p, name)) == _rows(getattr(own, name)) != [], name
    assert _rows(past[0].registry) != _rows(past[2].registry)
