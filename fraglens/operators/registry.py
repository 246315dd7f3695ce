"""The staged registry: npm and PyPI package records stacked under one normalised key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions import (
    blank_to_null,
    canonical_repo_url,
    is_stub_name,
    normalize_package_name,
    package_slug,
    registry_url,
)
from fraglens.operators.extract import (
    pypi_records,
    pypi_scaled_downloads,
    trailing_npm_downloads,
)

REGISTRY_COLUMNS = (
    "ecosystem",
    "package_name",
    "latest_version",
    "first_release_date",
    "latest_release_date",
    "homepage_url",
    "repository_url",
    "is_deprecated",
    "is_archived",
    "publisher",
    "downloads_90d",
    "is_stub_types",
)


def stub_package_flags(latest: DataFrame) -> DataFrame:
    """Type-stub flag for every latest registry target, tested on the raw name."""
    reg = latest.where(F.col("source_name").isin("npm_registry", "pypi_registry")).select(
        F.when(F.col("source_name") == "npm_registry", F.lit("npm")).otherwise(F.lit("pypi")).alias("ecosystem"),
        F.col("target").alias("raw_name"),
    )
    return reg.select("ecosystem", "raw_name", is_stub_name("raw_name", "ecosystem").alias("is_stub_types"))


def pypi_with_downloads(latest: DataFrame, factor: int = 3) -> DataFrame:
    """The PyPI records with their estimated downloads."""
    return pypi_records(latest).join(pypi_scaled_downloads(latest, factor), "package_name", "left")


def registry_staging(latest: DataFrame, npm: DataFrame, pypi: DataFrame, daily_downloads: DataFrame, snapshot_week: dt.date,
                     download_days: int = 90, columns: tuple[str, ...] = REGISTRY_COLUMNS) -> DataFrame:
    """Both registries as one table keyed by (ecosystem, normalised package name).

    ``npm`` and ``pypi`` hold the records extracted from ``latest``.  Both should be stored: ``npm`` is read twice.
    Packages whose latest fetch is not an ok, parsable document are absent.
    If two raw spellings normalise to one key, the later fetch wins; ``columns`` may ask for its ``raw_name`` too.
    """
    npm_dl = trailing_npm_downloads(daily_downloads, npm, latest, snapshot_week, download_days)
    npm_rows = npm.join(npm_dl, "package_name", "left").select(
        F.lit("npm").alias("ecosystem"),
        F.col("package_name").alias("raw_name"),
        "latest_version",
        "first_release_date",
        "latest_release_date",
        "homepage_url",
        "repository_url_raw",
        "is_deprecated",
        "publisher",
        "downloads_90d",
    )
    pypi_rows = pypi.select(
        F.lit("pypi").alias("ecosystem"),
        F.col("package_name").alias("raw_name"),
        "latest_version",
        "first_release_date",
        "latest_release_date",
        "homepage_url",
        "repository_url_raw",
        "is_deprecated",
        "publisher",
        "downloads_90d",
    )
    fetch = latest.where(F.col("source_name").isin("npm_registry", "pypi_registry")).select(
        F.when(F.col("source_name") == "npm_registry", F.lit("npm")).otherwise(F.lit("pypi")).alias("ecosystem"),
        F.col("target").alias("raw_name"),
        "fetched_at",
        "fetch_id",
    )
    rows = npm_rows.unionByName(pypi_rows).join(fetch, ["ecosystem", "raw_name"], "left")
    staged = rows.select(
        "ecosystem",
        normalize_package_name("raw_name", "ecosystem").alias("package_name"),
        "raw_name",
        "latest_version",
        "first_release_date",
        "latest_release_date",
        blank_to_null(F.trim("homepage_url")).alias("homepage_url"),
        canonical_repo_url("repository_url_raw").alias("repository_url"),
        F.coalesce("is_deprecated", F.lit(False)).alias("is_deprecated"),
        F.lit(False).alias("is_archived"),
        "publisher",
        F.col("downloads_90d").cast("long").alias("downloads_90d"),
        is_stub_name("raw_name", "ecosystem").alias("is_stub_types"),
        "fetched_at",
        "fetch_id",
    )
    value_cols = [c for c in columns if c not in ("ecosystem", "package_name")]
    return (
        staged.groupBy("package_name", "ecosystem")
        .agg(F.max_by(F.struct(*value_cols), F.struct("fetched_at", "fetch_id")).alias("r"))
        .select("ecosystem", "package_name", *[F.col(f"r.{c}").alias(c) for c in value_cols])
    )


def with_npm_downloads(staged: DataFrame, npm_downloads: DataFrame) -> DataFrame:
    """``registry_staging``'s rows with ``raw_name`` as they are in another week: only the downloads of npm packages differ."""
    totals = npm_downloads.select(F.lit("npm").alias("ecosystem"), F.col("package_name").alias("raw_name"), F.col("downloads_90d").alias("_total"))
    downloads = F.when(F.col("ecosystem") == "npm", F.col("_total")).otherwise(F.col("downloads_90d"))
    return staged.join(totals, ["ecosystem", "raw_name"], "left").withColumn("downloads_90d", downloads).select(*REGISTRY_COLUMNS)


def repo_fetch_targets(registry: DataFrame) -> DataFrame:
    """Distinct canonical repository URLs the run must fetch repository data for."""
    return registry.where(F.col("repository_url").isNotNull()).select(F.col("repository_url").alias("repo_url")).distinct()


def package_links(registry: DataFrame) -> DataFrame:
    """URL-safe slug and registry page URL per tracked package."""
    return registry.select(
        "ecosystem",
        "package_name",
        package_slug("ecosystem", "package_name").alias("slug"),
        registry_url("ecosystem", "package_name").alias("registry_url"),
    )


def package_key_normalize(df: DataFrame) -> DataFrame:
    """Trimmed lower-case ecosystem and name; PyPI separator runs become '-'."""
    return df.select(
        F.lower(F.trim("ecosystem")).alias("ecosystem"),
        normalize_package_name("package_name", "ecosystem").alias("package_name"),
        *[c for c in df.columns if c not in ("ecosystem", "package_name")],
    )
