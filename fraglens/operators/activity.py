"""Roll event histories up to one row per repository or package.

This is where the data volume is.  Every roll-up is an algebraic aggregation
(count, sum, max) that Spark combines map-side before the shuffle, so a
repository holding a large share of all events is reduced in each task
before it reaches its reducer.  Event-time windows end at the anchor T and
compare raw timestamp columns with literals, so the bounds reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraglens.config import SEVERITY_RANK
from fraglens.functions import (
    blank_to_null,
    is_bot,
    is_maintainer,
    normalize_ecosystem,
    normalize_package_name,
    ordinal,
    ts_lit,
)
from fraglens.operators.ranking import count_below_within


def repo_key(c: str = "repo_url") -> Column:
    return F.lower(F.trim(F.col(c)))


def _window(c: str, t: dt.date, days: int) -> Column:
    return (F.col(c) >= ts_lit(t - dt.timedelta(days=days))) & (F.col(c) < ts_lit(t))


def commit_rows(commits: DataFrame) -> DataFrame:
    """Every commit row's repository, sha, author key and effective time.

    The key is the first non-blank of ``user:<login>``, ``email:<email>``,
    ``name:<trimmed name>``, lower-cased.
    """
    key = F.lower(
        F.coalesce(
            F.concat(F.lit("user:"), blank_to_null("author_login")),
            F.concat(F.lit("email:"), blank_to_null("author_email")),
            F.concat(F.lit("name:"), F.trim(blank_to_null("author_name"))),
        )
    )
    return commits.select(
        repo_key().alias("repo_url"),
        "sha",
        key.alias("author_key"),
        F.coalesce("authored_at", "committed_at").alias("commit_at"),
    )


def commit_identities(commits: DataFrame) -> DataFrame:
    """One row per (repository, sha) with an author key and an effective commit time.

    Repeated copies of a commit collapse; the aggregation key includes the
    sha, so a hot repository spreads over many reducers.  The sha comes first,
    since sorting by it compares few characters; URLs all begin alike.
    """
    return (
        commit_rows(commits).groupBy("sha", "repo_url")
        .agg(F.min(F.struct("commit_at", "author_key")).alias("c"))
        .select("repo_url", "sha", "c.author_key", "c.commit_at")
    )


def commit_window(snapshot_week: dt.date, days: int = 365) -> Column:
    """Commits whose effective time (authored, else committed) falls in [T-days, T).

    Written on the raw columns, without ``coalesce``, so that Parquet can
    skip row groups outside the window.
    """
    return _window("authored_at", snapshot_week, days) | (
        F.col("authored_at").isNull() & _window("committed_at", snapshot_week, days)
    )


def commit_activity(
    commits: DataFrame, snapshot_week: dt.date, days: int = 365, cap: int | None = None
) -> DataFrame:
    """Per repository: last-year commit count, distinct authors, top author's share and last commit date.

    Only commits inside the window are read in full (the window reaches the
    scan); the repository list comes from the URL column alone.  Two-level
    aggregation: (repository, author) counts first, then per repository.
    Repositories whose commits all fall outside the window keep a row with
    0, 0, NULL, NULL.
    """
    ids = commit_identities(commits.where(commit_window(snapshot_week, days)))
    per_author = ids.groupBy("repo_url", "author_key").agg(
        F.count(F.lit(1)).alias("n"), F.max("commit_at").alias("last_at")
    )
    return activity_of_authors(commits.select(repo_key().alias("repo_url")).distinct(), per_author, cap)


def activity_of_authors(repos: DataFrame | None, per_author: DataFrame, cap: int | None = None,
                        by: tuple[str, ...] = ("repo_url",)) -> DataFrame:
    """``commit_activity`` of ``repos`` from the commits ``n`` and the latest time ``last_at`` of each author.

    Without ``repos`` it is that of every ``by`` group of authors.
    """
    per_repo = per_author.groupBy(*by).agg(
        F.sum("n").alias("commits"),
        F.count("author_key").alias("authors"),
        F.max(F.when(F.col("author_key").isNotNull(), F.col("n"))).alias("top"),
        F.max("last_at").alias("last_at"),
    )
    df = per_repo if repos is None else repos.join(per_repo, list(by), "left")
    df = df.select(
        *by,
        "last_at",
        F.coalesce("commits", F.lit(0)).alias("commits"),
        F.coalesce("authors", F.lit(0)).alias("authors"),
        "top",
    )
    share = F.when(F.col("commits") > 0, F.round(F.col("top") / F.col("commits"), 4))
    capped = F.lit(False) if cap is None else F.col("commits") >= F.lit(cap)
    return df.select(
        *by,
        F.to_date("last_at").alias("last_commit_date"),
        F.when(capped, F.lit(cap).cast("long")).otherwise(F.col("commits")).cast("long").alias("commits_last_365d"),
        F.when(capped, F.lit(0).cast("long")).otherwise(F.col("authors")).cast("long").alias(
            "unique_contributors_last_365d"
        ),
        F.when(capped, F.lit(None).cast("double")).otherwise(share).alias("top_contributor_share_365d"),
    )


def contributor_concentration(contributions: DataFrame, cap: int | None = None) -> DataFrame:
    """Per repository: top contributor's share of all contributions and the contributor count.

    Only rows with a positive count take part.  For a source that truncates
    its lists, ``cap`` is the length from which on a list counts as truncated
    (share NULL, count 0).
    """
    pos = F.col("contributions") > 0
    agg = contributions.groupBy(repo_key().alias("repo_url")).agg(
        F.count_if(pos).alias("n"),
        F.max(F.when(pos, F.col("contributions"))).alias("top"),
        F.sum(F.when(pos, F.col("contributions"))).alias("total"),
    )
    capped = F.lit(False) if cap is None else F.col("n") >= F.lit(cap)
    return agg.select(
        "repo_url",
        F.when(capped | (F.col("n") == 0), F.lit(None).cast("double"))
        .otherwise(F.round(F.col("top") / F.col("total"), 4))
        .alias("top_contributor_share_all_time"),
        F.when(capped, F.lit(0).cast("long")).otherwise(F.col("n")).cast("long").alias("contributors_all_time"),
    )


def release_cadence(releases: DataFrame, snapshot_week: dt.date, days: int = 365) -> DataFrame:
    """Per repository: releases in the last year and the year before, and the latest release.

    Drafts, undated rows and releases on or after T are dropped; the latest
    release is the greatest (date, tag) over all kept history; a missing tag
    sorts lowest among releases of the same day.
    """
    t = F.lit(snapshot_week).cast("date")
    d = F.to_date(F.coalesce("published_at", "created_at"))
    kept = ~F.coalesce(F.col("draft"), F.lit(False)) & d.isNotNull() & (d < t)
    rows = releases.select(repo_key().alias("repo_url"), F.when(kept, d).alias("d"), "tag_name")
    agg = rows.groupBy("repo_url").agg(
        F.count_if((F.col("d") >= F.date_sub(t, days)) & (F.col("d") < t)).alias("last"),
        F.count_if((F.col("d") >= F.date_sub(t, 2 * days)) & (F.col("d") < F.date_sub(t, days))).alias("prior"),
        F.max_by(
            F.when(F.col("d").isNotNull(), F.struct("d", "tag_name")),
            F.when(F.col("d").isNotNull(), F.struct("d", F.coalesce("tag_name", F.lit("")))),
        ).alias("latest"),
    )
    return agg.select(
        "repo_url",
        F.col("last").cast("long").alias("releases_last_365d"),
        F.col("prior").cast("long").alias("releases_prior_365d"),
        F.col("latest.tag_name").alias("latest_release_tag"),
        F.col("latest.d").alias("latest_release_date"),
    )


def outside_issue(snapshot_week: dt.date, days: int = 180) -> Column:
    """Whether an outsider opened the issue in [T-days, T): no pull request, bot or maintainer."""
    return (
        _window("created_at", snapshot_week, days)
        & ~F.coalesce(F.col("is_pull_request"), F.lit(False))
        & ~is_bot("user_type", "user_login")
        & ~is_maintainer("author_association")
    )


def eligible_issues(issues: DataFrame, snapshot_week: dt.date, days: int = 180) -> DataFrame:
    """Issues opened by outsiders in [T-days, T): no pull requests, bots or maintainers.

    One row per (repository, number); differing copies keep the earliest.
    """
    return (
        issues.where(outside_issue(snapshot_week, days))
        .groupBy("number", repo_key().alias("repo_url"))
        .agg(F.min(F.struct("created_at", "user_login")).alias("i"))
        .select("repo_url", "number", "i.created_at", "i.user_login")
    )


def first_replies(eligible: DataFrame, comments: DataFrame, snapshot_week: dt.date) -> DataFrame:
    """Adds ``reply_at``: when a non-bot maintainer other than its author first replied to each eligible issue.

    Comments are first reduced to one row per (issue, maintainer login) with
    its earliest time, so an issue with a very long thread joins only a
    handful of rows.
    """
    c = comments.where(
        (F.col("created_at") < ts_lit(snapshot_week))
        & F.col("user_login").isNotNull()
        & is_maintainer("author_association")
        & ~is_bot("user_type", "user_login")
    )
    per_login = c.groupBy(repo_key().alias("repo_url"), "number", F.col("user_login").alias("login")).agg(
        F.min("created_at").alias("reply_at")
    )
    by_other = F.when(F.col("login") != F.col("user_login"), F.col("reply_at"))
    return (
        eligible.join(per_login, ["number", "repo_url"], "left")
        .groupBy(*eligible.columns).agg(F.min(by_other).alias("reply_at"))
    )


def response_days(replied: DataFrame) -> DataFrame:
    """Days from each issue to its first reply; NULL without one."""
    secs = F.unix_micros("reply_at") / F.lit(1e6) - F.unix_micros("created_at") / F.lit(1e6)
    days = F.when(F.col("reply_at").isNotNull(), F.greatest(F.lit(0.0), secs / F.lit(86400.0)))
    return replied.select("repo_url", "number", days.alias("response_days"))


def first_maintainer_response(eligible: DataFrame, comments: DataFrame, snapshot_week: dt.date) -> DataFrame:
    """Days from each eligible issue to the first reply by a non-bot maintainer other than its author."""
    return response_days(first_replies(eligible, comments, snapshot_week))


def exact_median(df: DataFrame, key: list[str], value: str, out: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values for an even count).

    Values are first counted per (key, value), so repeated values collapse
    map-side.  The running count over the sorted distinct values comes from
    one global sort (see ``ranking``), so a repository holding a large share
    of all issues is spread over many tasks instead of sorted in one.  The
    middle values are then picked with a combinable per-key ``min``.
    """
    vc = df.where(F.col(value).isNotNull()).groupBy(*key, value).agg(F.count(F.lit(1)).alias("_c"))
    vc = count_below_within(vc, key, value, "_c", many_groups=True).withColumn("_cum", F.col("_below") + F.col("_c"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return vc.groupBy(*key).agg(
        ((F.min(F.when(F.col("_cum") >= lo, F.col(value))) + F.min(F.when(F.col("_cum") >= hi, F.col(value))))
         / F.lit(2.0)).alias(out)
    )


def issue_responsiveness(issues: DataFrame, eligible: DataFrame, responses: DataFrame) -> DataFrame:
    """Per repository with any issue: eligible issues in the window and exact median response days.

    No eligible issues gives 0 and 0.0; eligible issues without replies give a NULL median.
    """
    repos = issues.select(repo_key().alias("repo_url")).distinct()
    counts = eligible.groupBy("repo_url").agg(F.count(F.lit(1)).alias("n"))
    med = exact_median(responses, ["repo_url"], "response_days", "median")
    return (
        repos.join(counts, "repo_url", "left")
        .join(med, "repo_url", "left")
        .select(
            "repo_url",
            F.coalesce("n", F.lit(0)).cast("long").alias("issues_opened_last_180d"),
            F.when(F.coalesce("n", F.lit(0)) == 0, F.lit(0.0)).otherwise(F.col("median")).alias(
                "median_time_to_first_response_days"
            ),
        )
    )


def advisory_links(package_advisories: DataFrame) -> DataFrame:
    """Normalised (ecosystem, package, advisory) links, each once."""
    return package_advisories.select(
        normalize_ecosystem("ecosystem").alias("ecosystem"),
        normalize_package_name("package_name", "ecosystem").alias("package_name"),
        "advisory_id",
    ).distinct()


def vulnerability_rollup(registry: DataFrame, package_advisories: DataFrame, advisories: DataFrame) -> DataFrame:
    """Per tracked package: distinct advisories and the worst ranked severity.

    Severity ranks LOW < MODERATE (MEDIUM) < HIGH < CRITICAL; other values
    and advisories missing from the detail table count but do not rank.
    """
    sev = F.upper(F.trim("severity"))
    sev = F.when(sev == "MEDIUM", F.lit("MODERATE")).otherwise(sev)
    detail = advisories.select("advisory_id", ordinal(sev, SEVERITY_RANK).alias("rank"))
    links = advisory_links(package_advisories).join(detail, "advisory_id", "left")
    per_pkg = links.groupBy("ecosystem", "package_name").agg(
        F.count_distinct("advisory_id").alias("n"), F.max("rank").alias("rank")
    )
    label = F.element_at(F.array(*[F.lit(s) for s in SEVERITY_RANK]), F.col("rank") + 1)
    return (
        registry.select("ecosystem", "package_name")
        .join(per_pkg, ["ecosystem", "package_name"], "left")
        .select(
            "ecosystem",
            "package_name",
            F.coalesce("n", F.lit(0)).cast("long").alias("direct_vuln_count"),
            F.when(F.col("rank").isNotNull(), label).alias("highest_severity"),
        )
    )


# No-data values per roll-up, used for targets that a source returned nothing for.
ROLLUP_DEFAULTS = {
    "commits_last_365d": 0,
    "unique_contributors_last_365d": 0,
    "contributors_all_time": 0,
    "releases_last_365d": 0,
    "releases_prior_365d": 0,
    "issues_opened_last_180d": 0,
}

ROLLUP_COLUMNS = (
    "repo_url",
    "last_commit_date",
    "commits_last_365d",
    "unique_contributors_last_365d",
    "top_contributor_share_365d",
    "top_contributor_share_all_time",
    "contributors_all_time",
    "releases_last_365d",
    "releases_prior_365d",
    "latest_release_tag",
    "latest_release_date",
    "issues_opened_last_180d",
    "median_time_to_first_response_days",
    "is_usable",
)


def repo_signal_rollup(
    targets: DataFrame,
    commits: DataFrame,
    contributors: DataFrame,
    releases: DataFrame,
    issues: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Exactly one row per requested repository, with no-data placeholders where a source had nothing.

    ``is_usable`` records whether the commit fetch for the target produced a
    usable result in this run.  A repository whose issues nobody answered
    keeps its NULL median; only one without any issue row gets 0.
    """
    usable = (
        outcomes.where(F.col("source_name") == "github_commits")
        .groupBy(repo_key("target").alias("repo_url"))
        .agg(F.max(F.coalesce("usable", F.lit(False))).alias("is_usable"))
    )
    df = (
        targets.select("repo_url")
        .join(commits, "repo_url", "left")
        .join(contributors, "repo_url", "left")
        .join(releases, "repo_url", "left")
        .join(issues, "repo_url", "left")
        .join(usable, "repo_url", "left")
    )
    cols = []
    for c in ROLLUP_COLUMNS:
        if c in ROLLUP_DEFAULTS:
            cols.append(F.coalesce(F.col(c), F.lit(ROLLUP_DEFAULTS[c]).cast("long")).alias(c))
        elif c == "median_time_to_first_response_days":
            cols.append(F.when(F.col("issues_opened_last_180d").isNull(), F.lit(0.0)).otherwise(F.col(c)).alias(c))
        elif c == "is_usable":
            cols.append(F.coalesce(F.col(c), F.lit(False)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
