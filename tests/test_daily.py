"""Roll-ups from shared daily totals equal those from the events, week by week."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraglens.operators import activity, daily
from fraglens.sources.tables import TABLE_SCHEMAS, Tables
from tests.conftest import data_dir

T = dt.date(2026, 4, 20)
WEEKS = [T - dt.timedelta(days=7 * i) for i in (0, 1, 5)]


def same(one, two):
    rows = [sorted(map(str, df.select(*two.columns).collect())) for df in (one, two)]
    assert rows[0] == rows[1] and rows[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_week_equals_its_own_roll_up(spark, folder):
    t = Tables(spark, data_dir(folder))
    commits = daily.commit_days(t.commit_log, WEEKS[-1], T).cache()
    issues = daily.answered_issues(t.repo_issues, t.issue_comments, WEEKS[-1], T).cache()
    releases = daily.release_days(t.repo_releases).cache()
    for week in WEEKS:
        same(daily.commit_activity(commits, week), activity.commit_activity(t.commit_log, week))
        same(daily.release_cadence(releases, week), activity.release_cadence(t.repo_releases, week))
        eligible = activity.eligible_issues(t.repo_issues, week)
        replies = activity.first_maintainer_response(eligible, t.issue_comments, week)
        same(daily.issue_responsiveness(issues, week), activity.issue_responsiveness(t.repo_issues, eligible, replies))


def test_a_commit_recorded_on_several_days_counts_once_in_each_window(spark):
    """Copies (made up) lie before, at the start of and inside the windows, with different authors."""
    days = {"s1": [370, 366, 100], "s2": [365, 364], "s3": [372, 1], "s4": [0, 3], "s5": [900], "s6": [7, 8]}
    at = lambda n: dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc) - dt.timedelta(days=n)
    fields = TABLE_SCHEMAS["commit_log"].fieldNames()
    rows = [{"repo_url": "https://github.com/a/b", "sha": sha, "author_login": f"u{n % 3}", "authored_at": at(n)}
            for sha, copies in days.items() for n in copies]
    log = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], TABLE_SCHEMAS["commit_log"])
    by_day = daily.commit_days(log, WEEKS[-1], T)
    for week in WEEKS:
        same(daily.commit_activity(by_day, week), activity.commit_activity(log, week))
    assert daily.commit_activity(by_day, T).first().commits_last_365d == 5


def test_several_weeks_in_one_pass_equal_each_on_its_own(spark):
    t = Tables(spark, data_dir("odd"))
    commits, releases = daily.commit_days(t.commit_log, WEEKS[-1], T).cache(), daily.release_days(t.repo_releases).cache()
    activities, cadences = daily.commit_activity(commits, *WEEKS), daily.release_cadence(releases, *WEEKS)
    for week in WEEKS:
        same(activities.where(F.col("week") == week), activity.commit_activity(t.commit_log, week))
        same(cadences.where(F.col("week") == week), activity.release_cadence(t.repo_releases, week))


def test_days_that_all_windows_hold_are_summed_up(spark):
    """Made-up downloads of one package on every day, one of them recorded twice."""
    days = [(T - dt.timedelta(days=n), 10**n if n < 3 else n) for n in range(140)]
    rows = [("a", day, n) for day, n in [*days, days[50]]] + [("a", T - dt.timedelta(days=60), None), ("b", T - dt.timedelta(days=60), None)]
    log = spark.createDataFrame(rows, "package_name string, day date, downloads long")
    by_day = daily.download_days(log, WEEKS[1], T)
    assert by_day.where("package_name = 'a'").count() == 1 + 2 * 7
    for week in WEEKS[:2]:
        total = lambda df: df.where((F.col("day") >= week - dt.timedelta(days=90)) & (F.col("day") < week)).agg(F.sum("n")).first()[0]
        once = log.groupBy("package_name", "day").agg(F.max("downloads").alias("n"))
        assert total(by_day.withColumnRenamed("downloads", "n")) == total(once)
