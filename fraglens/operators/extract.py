"""Flatten landed registry, repository and scorecard documents into records.

Each extractor parses the JSON text once with ``from_json`` against the few
fields it reads.  Fields that may be a string or an object are declared as
strings: ``from_json`` then returns an object's raw JSON text, which is read
again with ``get_json_object``.  Maps keep document order, which the PyPI
"first project URL" rule needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraglens.functions import (
    blank_to_null,
    canonical_repo_url,
    date_lit,
    parse_utc_timestamp,
    truthy_variant,
)
from fraglens.sources.payloads import latest_parsed, with_status

NPM_SCHEMA = (
    "`dist-tags` map<string,string>, time map<string,string>, "
    "versions map<string, struct<repository: string, homepage: string, author: string, deprecated: variant>>, "
    "repository string, homepage string, author string, deprecated variant, "
    "maintainers array<struct<name: string>>"
)

PYPI_SCHEMA = (
    "info struct<version: string, home_page: string, project_urls: map<string,string>, "
    "classifiers: array<string>, author: string, maintainer: string>, "
    "releases map<string, array<struct<upload_time_iso_8601: string, upload_time: string>>>"
)

REPO_SCHEMA = (
    "id long, default_branch string, archived boolean, disabled boolean, stargazers_count long, "
    "language string, owner struct<login: string>"
)

# score is declared a double, so a non-numeric score (such as a quoted string) reads as NULL
SCORECARD_SCHEMA = "score double, checks array<string>, date string"

# project_urls keys searched first for a GitHub link, in priority order.
PYPI_REPO_KEYS = ("Source", "Source Code", "Repository", "Homepage", "Code", "GitHub")


def _is_object_text(c: Column) -> Column:
    return F.coalesce(F.ltrim(c).startswith("{"), F.lit(False))


def _first_truthy(*cols: Column) -> Column:
    """First value that is neither NULL nor an empty string / empty object."""
    out = None
    for c in cols:
        cond = c.isNotNull() & ~F.trim(c).isin("", "{}", "[]")
        out = F.when(cond, c) if out is None else out.when(cond, c)
    return out


def npm_package_extract(latest: DataFrame) -> DataFrame:
    """One package record per ok, parsable npm registry document."""
    d = latest_parsed(latest, "npm_registry").select(
        F.col("target").alias("package_name"), F.from_json("payload", NPM_SCHEMA).alias("j")
    )
    tag = blank_to_null(F.try_element_at(F.col("j.`dist-tags`"), F.lit("latest")))
    version = F.coalesce(tag, F.array_max(F.map_keys("j.versions")))
    d = d.select("package_name", "j", version.alias("latest_version"))
    v = F.try_element_at(F.col("j.versions"), F.col("latest_version"))
    repo = _first_truthy(v["repository"], F.col("j.repository"))
    author = _first_truthy(v["author"], F.col("j.author"))
    author_name = F.when(_is_object_text(author), F.get_json_object(author, "$.name")).otherwise(author)
    publisher = _first_truthy(author_name, F.get(F.col("j.maintainers"), 0)["name"])
    return d.select(
        "package_name",
        "latest_version",
        F.to_date(parse_utc_timestamp(F.try_element_at(F.col("j.time"), F.lit("created")))).alias("first_release_date"),
        F.to_date(parse_utc_timestamp(F.try_element_at(F.col("j.time"), F.col("latest_version")))).alias("latest_release_date"),
        _first_truthy(v["homepage"], F.col("j.homepage")).alias("homepage_url"),
        F.when(_is_object_text(repo), F.get_json_object(repo, "$.url")).alias("repository_url_raw"),
        publisher.alias("publisher"),
        (truthy_variant(v["deprecated"]) | truthy_variant("j.deprecated")).alias("is_deprecated"),
    )


def _pypi_parsed(latest: DataFrame) -> DataFrame:
    return latest_parsed(latest, "pypi_registry").select(
        F.col("target").alias("package_name"), F.from_json("payload", PYPI_SCHEMA).alias("j")
    )


def _release_date_columns() -> list[Column]:
    """First and latest release dates from the parsed ``j.releases`` map (no shuffle)."""

    def file_ts(f: Column) -> Column:
        return parse_utc_timestamp(
            F.coalesce(blank_to_null(f["upload_time_iso_8601"]), blank_to_null(f["upload_time"]))
        )

    times = F.transform_values(
        "j.releases", lambda k, files: F.filter(F.transform(files, file_ts), lambda t: t.isNotNull())
    )
    version_first = F.map_values(
        F.map_filter(F.transform_values(times, lambda k, ts: F.array_min(ts)), lambda k, t: t.isNotNull())
    )
    latest_ts = F.coalesce(F.array_max(F.try_element_at(times, F.col("j.info.version"))), F.array_max(version_first))
    return [
        F.to_date(F.array_min(version_first)).alias("first_release_date"),
        F.to_date(latest_ts).alias("latest_release_date"),
    ]


def pypi_release_dates(latest: DataFrame) -> DataFrame:
    """First and latest release dates from a PyPI document's release files.

    A file's time is its ISO upload time, else its plain upload time (UTC); a
    version's date is its earliest file.  The latest release is the newest
    file of ``info.version``, else the greatest version date.
    """
    return _pypi_parsed(latest).select("package_name", *_release_date_columns())


def _pypi_package_columns() -> list[Column]:
    """The repository is the first URL that names GitHub: by key, then any project URL in document order, then home_page."""
    urls = F.col("j.info.project_urls")
    candidates = F.concat(
        F.array(*[F.try_element_at(urls, F.lit(k)) for k in PYPI_REPO_KEYS]),
        F.coalesce(F.map_values(urls), F.array().cast("array<string>")),
        F.array("j.info.home_page"),
    )
    repo = F.get(F.filter(candidates, lambda u: F.lower(u).contains("github.com")), 0)
    return [
        F.col("j.info.version").alias("latest_version"),
        F.col("j.info.home_page").alias("homepage_url"),
        repo.alias("repository_url_raw"),
        F.coalesce(blank_to_null("j.info.author"), blank_to_null("j.info.maintainer")).alias("publisher"),
        F.coalesce(
            F.exists("j.info.classifiers", lambda c: c.contains("Development Status :: 7")), F.lit(False)
        ).alias("is_deprecated"),
    ]


def pypi_package_extract(latest: DataFrame) -> DataFrame:
    """One package record per ok, parsable PyPI project document."""
    return _pypi_parsed(latest).select("package_name", *_pypi_package_columns())


def pypi_records(latest: DataFrame) -> DataFrame:
    """Package record and release dates from one parse of each PyPI document."""
    return _pypi_parsed(latest).select("package_name", *_pypi_package_columns(), *_release_date_columns())


def _latest_per_canonical(df: DataFrame) -> DataFrame:
    """Keep the later fetch when several targets share one canonical repository URL."""
    return (
        df.where(F.col("repo_url").isNotNull())
        .groupBy("repo_url")
        .agg(F.max_by(F.struct(*[c for c in df.columns if c != "repo_url"]), F.struct("fetched_at", "fetch_id")).alias("r"))
        .select("repo_url", "r.*")
    )


def repo_extract(latest: DataFrame) -> DataFrame:
    """One repository record per ok, parsable repository document, keyed by canonical URL."""
    d = latest_parsed(latest, "github_repos").select(
        canonical_repo_url("target").alias("repo_url"),
        "fetch_id",
        "fetched_at",
        F.from_json("payload", REPO_SCHEMA).alias("j"),
    )
    d = _latest_per_canonical(d)
    url_owner = F.split_part(F.col("repo_url"), F.lit("/"), F.lit(4))
    return d.select(
        "repo_url",
        F.col("j.id").alias("repo_id"),
        F.col("j.default_branch").alias("default_branch"),
        F.coalesce("j.archived", F.lit(False)).alias("is_archived"),
        F.coalesce("j.disabled", F.lit(False)).alias("is_disabled"),
        F.coalesce("j.stargazers_count", F.lit(0).cast("long")).alias("stars"),
        F.col("j.language").alias("primary_language"),
        F.lower(F.coalesce(blank_to_null("j.owner.login"), url_owner)).alias("owner_login"),
        F.lit(0).alias("manifest_count"),
    )


def scorecard_extract(latest: DataFrame) -> DataFrame:
    """One posture record per repository; a not-found response keeps a row with no score."""
    d = with_status(latest).where(F.col("source_name") == "openssf_scorecard").select(
        canonical_repo_url("target").alias("repo_url"),
        "fetch_id",
        "fetched_at",
        "outcome",
        "status",
        "payload",
    )
    d = d.where((F.col("status") == "parsed") | (F.col("outcome") == "missing"))
    d = _latest_per_canonical(d)
    j = F.from_json("payload", SCORECARD_SCHEMA)
    parsed = F.col("status") == "parsed"
    return d.select(
        "repo_url",
        F.when(parsed, j["score"]).alias("aggregate_score"),
        F.when(parsed, F.coalesce(F.size(j["checks"]).cast("long"), F.lit(0).cast("long")))
        .otherwise(F.lit(0).cast("long"))
        .alias("check_count"),
        F.when(parsed, F.to_date(parse_utc_timestamp(j["date"]))).alias("scorecard_date"),
    )


def repo_url_canonicalize(npm: DataFrame, pypi: DataFrame) -> DataFrame:
    """Distinct raw repository references with their canonical URL (or NULL)."""
    raw = (
        npm.select(F.col("repository_url_raw").alias("raw_url"))
        .unionByName(pypi.select(F.col("repository_url_raw").alias("raw_url")))
        .where(F.col("raw_url").isNotNull())
        .distinct()
    )
    return raw.select("raw_url", canonical_repo_url("raw_url").alias("repo_url"))


def pypi_scaled_downloads(latest: DataFrame, factor: int = 3) -> DataFrame:
    """90-day PyPI downloads as ``factor`` x last month; missing gives 0, failure gives NULL."""
    targets = latest.where(F.col("source_name") == "pypi_registry").select(F.col("target").alias("package_name"))
    dl = with_status(latest).where(F.col("source_name") == "pypi_downloads").select(
        F.col("target").alias("package_name"),
        "outcome",
        "status",
        F.get_json_object("payload", "$.data.last_month").alias("last_month"),
    )
    value = (
        F.when(F.col("outcome") == "missing", F.lit(0).cast("long"))
        .when(F.col("status") == "parsed", F.col("last_month").try_cast("long") * F.lit(factor))
    )
    return targets.join(dl.select("package_name", value.alias("downloads_90d")), "package_name", "left")


def trailing_npm_downloads(
    daily: DataFrame, npm_packages: DataFrame, latest: DataFrame, snapshot_week: dt.date, days: int = 90
) -> DataFrame:
    """Sum of daily downloads over [T-days, T-1] per tracked npm package.

    A repeated (package, day) counts once with its greatest value; a tracked
    package without rows gives 0, one whose registry fetch failed gives NULL.
    The date filter is pushed into the Parquet scan.
    """
    t = date_lit(snapshot_week)
    window = daily.where((F.col("day") >= F.date_sub(t, days)) & (F.col("day") < t))
    per_day = window.groupBy("package_name", "day").agg(F.max("downloads").alias("downloads"))
    totals = per_day.groupBy("package_name").agg(F.sum("downloads").alias("total"))
    failed = latest.where(
        (F.col("source_name") == "npm_registry") & (F.col("outcome") == "error")
    ).select(F.col("target").alias("package_name"), F.lit(True).alias("failed"))
    return (
        npm_packages.select("package_name")
        .join(totals, "package_name", "left")
        .join(failed, "package_name", "left")
        .select(
            "package_name",
            F.when(F.col("failed"), F.lit(None).cast("long"))
            .otherwise(F.coalesce("total", F.lit(0).cast("long")))
            .alias("downloads_90d"),
        )
    )
