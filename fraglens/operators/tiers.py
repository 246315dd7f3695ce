"""Severity tiers over time, stored as stretches of weeks instead of one row per week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PACKAGE = ["ecosystem", "package_name", "methodology_version"]


def tier_stretches(scores: DataFrame) -> DataFrame:
    """One row per unbroken run of a methodology's weeks in which a package has the same severity tier.

    Tiers compare only within one methodology version, so weeks are counted among those of the same version: weeks that
    only other versions have don't end a run, but a week of the version without the package does.  Repeated rows count
    once.
    """
    version = Window.partitionBy("methodology_version").orderBy("snapshot_week")
    weeks = scores.select("methodology_version", "snapshot_week").distinct().withColumn("n", F.row_number().over(version))
    rows = scores.groupBy(*PACKAGE, "snapshot_week").agg(F.min("severity_tier").alias("severity_tier")).join(
        F.broadcast(weeks), ["methodology_version", "snapshot_week"])  # one row per stored week
    # within a run of equal tiers, the week's number grows exactly as fast as the row's
    row = F.row_number().over(Window.partitionBy(*PACKAGE, "severity_tier").orderBy("n"))
    return rows.withColumn("run", F.col("n") - row).groupBy(*PACKAGE, "severity_tier", "run").agg(
        F.min("snapshot_week").alias("from_week"), F.max("snapshot_week").alias("to_week"), F.count(F.lit(1)).alias("weeks"),
    ).select(*PACKAGE, "from_week", "to_week", "severity_tier", "weeks")


def tiers_in(stretches: DataFrame, week: dt.date) -> DataFrame:
    """Each package's tier in one week; the filter on both ends of a stretch reaches the stored table's scan."""
    return stretches.where((F.col("from_week") <= F.lit(week)) & (F.col("to_week") >= F.lit(week))).select(*PACKAGE, "severity_tier")


def changes_between(stretches: DataFrame, earlier: dt.date, later: dt.date) -> DataFrame:
    """Packages scored under one methodology in both weeks whose tiers differ, without reading the weeks between."""
    before = tiers_in(stretches, earlier).withColumnRenamed("severity_tier", "earlier_tier")
    return before.join(tiers_in(stretches, later), PACKAGE).where("earlier_tier <> severity_tier")


def gate_calibration(scores: DataFrame, signals: int, non_release: int, importance: float, confidence: tuple[str, ...],
                     share: float = 0.01) -> DataFrame:
    """For each whole risk floor from 0 to 100, the packages that the flag gate would let through.

    ``suggested`` marks the least floor that lets at most ``share`` of the scored packages through.  Packages are counted
    once per whole part of their risk; what passes a floor is the sum of all counts from it upwards.
    """
    package = scores.groupBy("ecosystem", "package_name").agg(F.min(F.struct(
        "risk_score", "confidence", "signals_above_threshold", "non_paired_signals_above_threshold",
        "importance_percentile_within_eligible")).alias("s")).select("ecosystem", "s.*")
    passes = (
        F.col("confidence").isin(*confidence) & (F.col("signals_above_threshold") >= signals)
        & (F.col("non_paired_signals_above_threshold") >= non_release) & (F.col("importance_percentile_within_eligible") >= importance)
        & (F.col("risk_score") >= 0)
    )
    counts = package.where(F.col("ecosystem").isin("npm", "pypi")).groupBy(
        F.when(passes, F.least(F.floor("risk_score"), F.lit(100))).alias("id")
    ).agg(F.count(F.lit(1)).alias("scored"), *[F.count_if(F.col("ecosystem") == e).alias(e) for e in ("npm", "pypi")])
    # packages that pass no floor have no risk to count under; they only belong to the total
    floors = scores.sparkSession.range(-1, 101).join(counts.withColumn("id", F.coalesce("id", F.lit(-1))), "id", "left").na.fill(0)
    upwards = Window.orderBy(F.desc("id"))
    passing = {e: F.sum(e).over(upwards) for e in ("npm", "pypi")}
    total = F.sum("scored").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    table = floors.select(
        "id", *[c.alias(f"{e}_passing") for e, c in passing.items()],
        F.when(total > 0, (passing["npm"] + passing["pypi"]) / total).otherwise(F.lit(0.0)).alias("share"),
    ).where("id >= 0")
    below = F.lag("share").over(Window.orderBy("id"))
    return table.select(F.col("id").cast("int").alias("risk_floor"), "npm_passing", "pypi_passing", "share",
                        ((F.col("share") <= share) & F.coalesce(below > share, F.lit(True))).alias("suggested"))
