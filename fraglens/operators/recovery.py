"""Rescoring a week after failed fetches were retried."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.config import ScoringConfig
from fraglens.operators.scoring import flag_gates, grade

KEY = ["ecosystem", "package_name"]
DECISIONS = ("confidence", "severity_tier", "flagged")


def merge_retries(outcomes: DataFrame, retried: DataFrame) -> DataFrame:
    """The week's attempts with each retried (source_name, target) as one attempt that is as good as its best retry."""
    target = ["source_name", "target"]
    known = lambda c: F.coalesce(c, F.lit(False))
    again = retried.groupBy(*target).agg(
        *[F.max(known(c)).alias(c) for c in ("emitted", "usable")],
        *[F.min(known(c)).alias(c) for c in ("raised", "truncated")],
        F.max("recorded_at").alias("recorded_at"),
    )
    return outcomes.select(*again.columns).join(again, target, "left_anti").unionByName(again)


def regrade(scores: DataFrame, packages: DataFrame, before: DataFrame, after: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """One week's stored scores with their decisions under two health roll-ups.

    ``first_`` columns follow ``before``, the others ``after``; ``changed`` tells whether any differs.  Copies of a
    score count once.  A package missing from ``packages`` has low confidence.
    """
    mapped = packages.select(*KEY, "mapping_bucket", "is_reduced_confidence_age").dropDuplicates(KEY)
    df = scores.drop(*DECISIONS).dropDuplicates(KEY).join(mapped, KEY, "left").withColumn("is_eligible", F.lit(True))
    flagged = F.lit(True)
    for gate in flag_gates(cfg):
        flagged = flagged & gate
    df = grade(df, before, cfg).withColumn("flagged", flagged).withColumnsRenamed({c: f"first_{c}" for c in DECISIONS})
    df = grade(df, after, cfg).withColumn("flagged", flagged)
    changed = F.lit(False)
    for c in DECISIONS:
        changed = changed | (F.col(c) != F.col(f"first_{c}"))
    return df.withColumn("changed", changed).drop("mapping_bucket", "is_reduced_confidence_age", "is_eligible")
