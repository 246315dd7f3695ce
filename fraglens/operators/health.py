"""Source health: grading this run's fetches, reading telemetry and rolling it up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.config import CRITICAL_SOURCES, EXPECTED_SOURCES
from fraglens.functions import date_lit, parse_utc_timestamp
from fraglens.sources.payloads import is_json_object

HEALTH_KEYS = (
    "source_name", "status", "last_success_at", "stale", "failure_count", "note", "latency_ms", "row_count", "window",
)
HEALTH_LINE_SCHEMA = (
    "source_name string, status string, last_success_at string, stale boolean, failure_count long, "
    "note string, latency_ms double, row_count long, window string"
)
STATUSES = ("ok", "degraded", "failed")


def ingest_status(outcomes: DataFrame, min_ratio: float = 0.90) -> DataFrame:
    """Grade each source's run as ok, degraded or failed from its per-target outcomes."""
    agg = outcomes.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.col("usable")).alias("usable"),
        F.count_if(F.col("raised")).alias("errors"),
        F.count_if(F.col("emitted")).alias("row_count"),
        F.max(F.coalesce("truncated", F.lit(False))).alias("truncated"),
        F.max("recorded_at").alias("last_at"),
    )
    a = F.col("attempted")
    failed = (a == 0) | (F.col("row_count") == 0) | (F.col("errors") == a)
    ratio_rule = (F.col("usable") / a < F.lit(min_ratio)) | (F.col("errors") / a > F.lit(1.0) - F.lit(min_ratio))
    status = F.when(failed, F.lit("failed")).when(ratio_rule | F.col("truncated"), F.lit("degraded")).otherwise(
        F.lit("ok")
    )
    failures = F.when(failed, F.lit(1)).otherwise(
        F.when(ratio_rule, F.lit(1)).otherwise(F.lit(0)) + F.when(F.col("truncated"), F.lit(1)).otherwise(F.lit(0))
    )
    return agg.select(
        "source_name",
        status.alias("status"),
        (status != "ok").alias("stale"),
        failures.cast("long").alias("failure_count"),
        F.col("row_count").cast("long").alias("row_count"),
        F.when(status == "ok", F.col("last_at")).alias("last_success_at"),
    )


def _expected(spark, expected: tuple[str, ...]) -> DataFrame:
    return spark.createDataFrame([(s,) for s in expected], "source_name string")


def fill_missing_sources(status: DataFrame, expected: tuple[str, ...] = EXPECTED_SOURCES) -> DataFrame:
    """Add a failed, stale row (1 failure, 0 rows) for each expected source with no row."""
    missing = _expected(status.sparkSession, expected).join(status.select("source_name"), "source_name", "left_anti")
    filler = missing.select(
        "source_name",
        F.lit("failed").alias("status"),
        F.lit(True).alias("stale"),
        F.lit(1).cast("long").alias("failure_count"),
        F.lit(0).cast("long").alias("row_count"),
    )
    return status.unionByName(filler, allowMissingColumns=True)


def source_category(name: Column) -> Column:
    return (
        F.when(name.startswith("github_"), F.lit("repo"))
        .when(name == "deps_dev", F.lit("dependency_graph"))
        .when(name == "osv", F.lit("security"))
        .when(name == "openssf_scorecard", F.lit("repo_posture"))
        .otherwise(F.lit("registry"))
    )


def source_health_run(outcomes: DataFrame, snapshot_week: dt.date, min_ratio: float = 0.90,
                      expected: tuple[str, ...] = EXPECTED_SOURCES) -> DataFrame:
    """This week's source table: graded sources, missing ones failed, each with a category."""
    df = fill_missing_sources(ingest_status(outcomes, min_ratio), expected)
    return df.select(
        "source_name",
        date_lit(snapshot_week).alias("snapshot_week"),
        source_category(F.col("source_name")).alias("source_category"),
        "status",
        "stale",
        "failure_count",
        "row_count",
        F.col("last_success_at").cast("timestamp").alias("last_success_at"),
    )


def is_unhealthy() -> Column:
    return (
        (F.col("status") != "ok")
        | F.coalesce(F.col("stale"), F.lit(False))
        | F.coalesce(F.col("failure_count") > 0, F.lit(False))
        | F.coalesce(F.col("row_count") == 0, F.lit(True))
    )


def health_rollup(health: DataFrame, mode: str = "live", critical: tuple[str, ...] = CRITICAL_SOURCES) -> DataFrame:
    """One row: unhealthy sources and unhealthy critical sources (both 0 outside live mode)."""
    live = F.lit(mode == "live")
    agg = health.agg(
        F.count_if(is_unhealthy()).alias("u"),
        F.count_if(is_unhealthy() & F.col("source_name").isin(*critical)).alias("c"),
    )
    return agg.select(
        F.when(live, F.col("u")).otherwise(F.lit(0)).cast("long").alias("unhealthy_sources"),
        F.when(live, F.col("c")).otherwise(F.lit(0)).cast("long").alias("critical_unhealthy_sources"),
    )


def parse_health_lines(log: DataFrame) -> DataFrame:
    """Parse telemetry lines; drop blank or malformed lines, unknown keys and unknown statuses."""
    keys = F.json_object_keys("line")
    ok_keys = F.forall(keys, lambda k: k.isin(*HEALTH_KEYS))
    j = F.from_json("line", HEALTH_LINE_SCHEMA)
    parsed = log.where(F.trim("line") != "").select(
        *[c for c in log.columns if c != "line"], is_json_object("line").alias("_whole"), ok_keys.alias("_ok_keys"), j.alias("j")
    )
    kept = parsed.where(F.col("_whole") & F.col("_ok_keys") & F.col("j.status").isin(*STATUSES))
    return kept.select(
        *[c for c in log.columns if c != "line"],
        "j.source_name",
        "j.status",
        parse_utc_timestamp(F.col("j.last_success_at")).alias("last_success_at"),
        "j.stale",
        "j.failure_count",
        "j.note",
        "j.latency_ms",
        "j.row_count",
        "j.window",
    )


def health_log_read(log: DataFrame, week: dt.date) -> DataFrame:
    """Trusted telemetry lines of one week, with their append sequence number."""
    return parse_health_lines(log.where(F.col("week") == date_lit(week))).drop("week")


STATUS_COLUMNS = ("source_name", "status", "last_success_at", "stale", "failure_count", "note", "latency_ms", "row_count")


def latest_source_status(lines: DataFrame) -> DataFrame:
    """The last appended line per source (greatest seq)."""
    value_cols = [c for c in STATUS_COLUMNS if c != "source_name"]
    return (
        lines.groupBy("source_name")
        .agg(F.max_by(F.struct(*value_cols), "seq").alias("s"))
        .select("source_name", *[F.col(f"s.{c}").alias(c) for c in value_cols])
    )


def expected_source_status(latest: DataFrame, expected: tuple[str, ...] = EXPECTED_SOURCES) -> DataFrame:
    """Latest status per source with every expected source present (absent ones failed)."""
    df = fill_missing_sources(latest.select("source_name", "status", "stale", "failure_count", "row_count",
                                            "last_success_at"), expected)
    return df.select("source_name", "status", "stale", "failure_count", "row_count", "last_success_at")


def blocking_sources(expected_status: DataFrame, latest: DataFrame, critical: tuple[str, ...] = CRITICAL_SOURCES,
                     limit: int = 20) -> DataFrame:
    """Unhealthy critical sources with their latest note, by name, at most ``limit``."""
    df = expected_status.where(F.col("source_name").isin(*critical) & is_unhealthy())
    return (
        df.join(latest.select("source_name", "note"), "source_name", "left")
        .select("source_name", "status", "note")
        .orderBy("source_name")
        .limit(limit)
    )


HEALTH_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
