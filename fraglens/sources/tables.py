"""Declared schemas of the landed input tables and a typed Parquet reader.

Schemas are explicit (no inference), so a column that happens to be all NULL
in one week still has its declared type, and only the columns a query selects
are read from Parquet (column pruning reaches the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS, DT = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "landed_payloads": _schema(
        ("fetch_id", L), ("source_name", S), ("target", S), ("fetched_at", TS), ("outcome", S), ("payload", S)
    ),
    "dependency_edges": _schema(
        ("snapshot_at", TS), ("system", S), ("name", S), ("dependent_name", S), ("minimum_depth", I)
    ),
    "commit_log": _schema(
        ("repo_url", S), ("sha", S), ("author_login", S), ("author_email", S), ("author_name", S),
        ("authored_at", TS), ("committed_at", TS), ("message", S),
    ),
    "repo_releases": _schema(
        ("release_id", L), ("repo_url", S), ("tag_name", S), ("draft", B), ("published_at", TS), ("created_at", TS)
    ),
    "repo_issues": _schema(
        ("repo_url", S), ("number", L), ("created_at", TS), ("user_login", S), ("user_type", S),
        ("author_association", S), ("is_pull_request", B), ("title", S),
    ),
    "issue_comments": _schema(
        ("comment_id", L), ("repo_url", S), ("number", L), ("created_at", TS), ("user_login", S),
        ("user_type", S), ("author_association", S), ("body", S),
    ),
    "daily_downloads": _schema(("package_name", S), ("day", DT), ("downloads", L)),
    "contributions": _schema(("repo_url", S), ("contributor", S), ("contributions", L)),
    "package_advisories": _schema(("ecosystem", S), ("package_name", S), ("advisory_id", S)),
    "advisories": _schema(("advisory_id", S), ("severity", S), ("published_at", TS), ("summary", S)),
    "ingest_outcomes": _schema(
        ("source_name", S), ("target", S), ("emitted", B), ("usable", B), ("raised", B), ("truncated", B),
        ("recorded_at", TS),
    ),
    "health_log": _schema(("seq", L), ("week", DT), ("line", S)),
    "stored_scores": _schema(
        ("snapshot_week", DT), ("methodology_version", S), ("ecosystem", S), ("package_name", S),
        ("importance_score", D), ("fragility_score", D), ("risk_score", D), ("severity_tier", S), ("flagged", B),
        ("confidence", S), ("importance_percentile_within_eligible", D), ("signals_above_threshold", I),
        ("non_paired_signals_above_threshold", I),
    ),
    "stored_packages": _schema(
        ("snapshot_week", DT), ("ecosystem", S), ("package_name", S), ("mapping_bucket", S), ("exclusion_reason", S),
        ("is_reduced_confidence_age", B), ("expected_state", S), ("expected_flagged", B),
    ),
}
TABLE_SCHEMAS["retried_outcomes"] = TABLE_SCHEMAS["ingest_outcomes"]

#: Columns of the stored signal table of each repository source.
SIGNAL_SCHEMAS: dict[str, T.StructType] = {
    "github_commits": _schema(
        ("repo_url", S), ("last_commit_date", DT), ("commits_last_365d", L), ("unique_contributors_last_365d", L),
        ("top_contributor_share_365d", D),
    ),
    "github_contributors": _schema(
        ("repo_url", S), ("top_contributor_share_all_time", D), ("contributors_all_time", L)
    ),
    "github_releases": _schema(
        ("repo_url", S), ("releases_last_365d", L), ("releases_prior_365d", L), ("latest_release_tag", S),
        ("latest_release_date", DT),
    ),
    "github_issues": _schema(
        ("repo_url", S), ("issues_opened_last_180d", L), ("median_time_to_first_response_days", D)
    ),
}

#: Columns of the hand-kept seed files, by table and layout.
SEED_LAYOUTS: dict[tuple[str, str], T.StructType] = {
    ("commits", "current"): SIGNAL_SCHEMAS["github_commits"],
    ("contributors", "current"): SIGNAL_SCHEMAS["github_contributors"],
    ("commits", "older"): _schema(("repo_url", S), ("last_commit_date", DT), ("commits_last_365d", L)),
    ("contributors", "older"): _schema(("repo_url", S), ("top_contributor_share_365d", D), ("contributors_last_365d", L)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the landed tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
