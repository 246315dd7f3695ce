"""Daily totals of the event tables, from which the roll-ups of any number of weeks are read.

Scoring several past weeks would read every event table once per week, although their windows overlap almost wholly.
Here each table is read once and reduced to days; since windows begin and end at midnight, a week's roll-up is then a sum
over its days and equals the one from the events.

An event may have been recorded several times with different times, and a window counts it once, at the earliest time
inside.  So each day's copy carries ``earlier``, the day of the copy before it: it counts in a window that holds its day
but not that one.  Events outside all windows only keep their repository, as rows without a day.

Most days lie in the windows of all weeks.  No week tells them apart, so they are summed up as one day, the first of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions import date_lit
from fraglens.operators import activity


def _day(at: str, first: dt.date, last: dt.date, days: int) -> Column:
    """The day of ``at``, or the first day that the windows of all weeks from ``first`` to ``last`` hold if they hold this one too."""
    day, shared = F.to_date(at), last - dt.timedelta(days=days)
    return F.when((day >= date_lit(shared)) & (day < date_lit(first)), date_lit(shared)).otherwise(day).alias("day")


def _copies_by_day(events: DataFrame, key: str, at: str, detail: str, day: Column) -> DataFrame:
    """One row per (repo_url, ``key``, ``day``) with the day's first copy and the day of the copy before it."""
    return (
        events.groupBy(key, "repo_url", day).agg(F.min(F.struct(at, detail)).alias("c"))
        .withColumn("earlier", F.lag("day").over(Window.partitionBy(key, "repo_url").orderBy("day")))
        .select("repo_url", key, "day", "earlier", f"c.{at}", f"c.{detail}")
    )


def _counts(week: dt.date, days: int) -> Column:
    """Whether a day's copies count in the ``days`` before ``week``."""
    start = date_lit(week - dt.timedelta(days=days))
    return (F.col("day") >= start) & (F.col("day") < date_lit(week)) & (F.col("earlier").isNull() | (F.col("earlier") < start))


def _only_if(inside: Column, *columns: str) -> list[Column]:
    return [F.when(inside, F.col(c)).alias(c) for c in columns]


def _by_week(by_day: DataFrame, key: list[str], totals: Iterable[Column]) -> DataFrame:
    """One row per ``key`` and week from the weeks' ``totals``, all of which are summed up in the same pass."""
    return by_day.groupBy(*key).agg(F.array(*totals).alias("weeks")).select(*key, F.inline("weeks"))


def commit_days(commits: DataFrame, first: dt.date, last: dt.date, days: int = 365) -> DataFrame:
    """Commits per repository, author and day, for the windows of the weeks from ``first`` to ``last``."""
    inside = activity.commit_window(last, days + (last - first).days)
    times = _only_if(inside, "sha", "authored_at", "committed_at")
    authors = ["author_login", "author_email", "author_name"]
    rows = commits.select("repo_url", *times, *_only_if(inside, *authors))
    copies = _copies_by_day(activity.commit_rows(rows), "sha", "commit_at", "author_key", _day("commit_at", first, last, days))
    return copies.groupBy("repo_url", "author_key", "day", "earlier").agg(
        F.count("day").alias("n"), F.max("commit_at").alias("last_at"))


def commit_activity(by_day: DataFrame, *weeks: dt.date, days: int = 365, cap: int | None = None) -> DataFrame:
    """The ``activity.commit_activity`` of each week, named by ``week``, from one pass over ``commit_days``."""
    def authored(week: dt.date) -> Column:
        n, last_at = _only_if(_counts(week, days), "n", "last_at")
        return F.struct(date_lit(week).alias("week"), F.sum(n).alias("n"), F.max(last_at).alias("last_at"))

    per_author = _by_week(by_day, ["repo_url", "author_key"], map(authored, weeks))
    # authors without a commit in a week's window still keep their repository in that week
    per_author = per_author.withColumn("author_key", F.when(F.col("n").isNotNull(), F.col("author_key")))
    return activity.activity_of_authors(None, per_author, cap, ("week", "repo_url"))


def answered_issues(issues: DataFrame, comments: DataFrame, first: dt.date, last: dt.date, days: int = 180) -> DataFrame:
    """Outsiders' issues in the windows of the weeks from ``first`` to ``last``, each with its first maintainer reply."""
    inside = activity.outside_issue(last, days + (last - first).days)
    rows = issues.select(activity.repo_key().alias("repo_url"), *_only_if(inside, "number", "created_at", "user_login"))
    copies = _copies_by_day(rows, "number", "created_at", "user_login", _day("created_at", first, last, days))
    return activity.first_replies(copies, comments, last)


def issue_responsiveness(answered: DataFrame, week: dt.date, days: int = 180) -> DataFrame:
    """A week's ``activity.issue_responsiveness`` from ``answered_issues``; replies from that week on don't count yet."""
    replied = F.when(F.to_date("reply_at") < date_lit(week), F.col("reply_at"))
    eligible = answered.where(_counts(week, days)).withColumn("reply_at", replied)
    return activity.issue_responsiveness(answered, eligible, activity.response_days(eligible))


def release_days(releases: DataFrame) -> DataFrame:
    """Releases per repository and day with the day's greatest tag; drafts and undated ones have no day."""
    day = F.when(~F.coalesce("draft", F.lit(False)), F.to_date(F.coalesce("published_at", "created_at")))
    return releases.groupBy(activity.repo_key().alias("repo_url"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max_by("tag_name", F.coalesce("tag_name", F.lit(""))).alias("tag_name"))


def release_cadence(by_day: DataFrame, *weeks: dt.date, days: int = 365) -> DataFrame:
    """The ``activity.release_cadence`` of each week, named by ``week``, from one pass over ``release_days``."""
    def released(week: dt.date) -> Column:
        t = date_lit(week)
        day = F.when(F.col("day") < t, F.col("day"))
        number = lambda start, end: F.coalesce(F.sum(F.when((day >= F.date_sub(t, start)) & (day < F.date_sub(t, end)), F.col("n"))), F.lit(0))
        return F.struct(
            t.alias("week"), number(days, 0).alias("releases_last_365d"), number(2 * days, days).alias("releases_prior_365d"),
            F.max_by("tag_name", day).alias("latest_release_tag"), F.max(day).alias("latest_release_date"))

    return _by_week(by_day, ["repo_url"], map(released, weeks))


def download_days(downloads: DataFrame, first: dt.date, last: dt.date, days: int = 90) -> DataFrame:
    """Each package's downloads per day, once, for the windows of the weeks from ``first`` to ``last``."""
    inside = (F.col("day") >= date_lit(first - dt.timedelta(days=days))) & (F.col("day") < date_lit(last))
    per_day = downloads.where(inside).groupBy("package_name", "day").agg(F.max("downloads").alias("downloads"))
    return per_day.groupBy("package_name", _day("day", first, last, days)).agg(F.sum("downloads").alias("downloads"))
