"""The canonical analysis questions asked of a finished week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions import date_lit
from fraglens.operators.ranking import global_row_number

KEY = ["ecosystem", "package_name"]


def top_sentences(evidence: DataFrame, n: int) -> DataFrame:
    """Each package's ``n`` strongest evidence sentences (contribution desc, then signal name) joined by ' | '."""
    w = Window.partitionBy(*KEY).orderBy(F.col("contribution").desc(), F.col("signal_name").asc())
    top = evidence.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return top.groupBy(*KEY).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_r", "evidence"))), lambda s: s["evidence"]), " | "
        ).alias("evidence")
    )


def flagged_with_evidence(scores: DataFrame, evidence: DataFrame, ecosystem: str) -> DataFrame:
    """Flagged packages of one ecosystem by risk, scores at 1 dp, with their three strongest sentences."""
    f = scores.where(F.col("flagged") & (F.col("ecosystem") == ecosystem))
    return f.join(top_sentences(evidence, 3), KEY, "left").select(
        *KEY,
        F.round("importance_score", 1).alias("importance_score"),
        F.round("fragility_score", 1).alias("fragility_score"),
        F.round("risk_score", 1).alias("risk_score"),
        "severity_tier",
        "evidence",
    ).orderBy(F.col("risk_score").desc(), "package_name")


def flagged_by_tier(scores: DataFrame) -> DataFrame:
    """Flagged count per ecosystem and tier."""
    return scores.where("flagged").groupBy("ecosystem", "severity_tier").agg(
        F.count(F.lit(1)).cast("long").alias("flagged_count")
    )


def near_misses(scores: DataFrame, flags: DataFrame, fragility_floor: float = 40.0) -> DataFrame:
    """Risky-looking packages that were not flagged, with the gate that stopped them."""
    s = scores.where(
        ~F.col("flagged")
        & (F.col("severity_tier").isin("Elevated", "High", "Critical") | (F.col("fragility_score") >= fragility_floor))
    ).join(flags.select(*KEY, F.col("flag_reason").alias("reason")), KEY, "left")
    order = [F.col("importance_score").desc(), F.col("risk_score").desc(), F.col("package_name").asc(),
             F.col("ecosystem").asc()]
    return global_row_number(s, order, "row_order").select(
        "row_order",
        *KEY,
        F.round("importance_score", 1).alias("importance_score"),
        F.round("fragility_score", 1).alias("fragility_score"),
        F.round("risk_score", 1).alias("risk_score"),
        "severity_tier",
        "reason",
    )


def archived_exclusions(packages: DataFrame) -> DataFrame:
    return packages.where(F.col("exclusion_reason") == "archived_deprecated").select(
        *KEY, "is_deprecated", "is_archived", "repository_url"
    )


def unmappable_exclusions(packages: DataFrame) -> DataFrame:
    return packages.where(F.col("exclusion_reason") == "unmappable").select(
        *KEY, "repository_url", "mapping_bucket", "mapping_points"
    )


def ecosystem_leaders(scores: DataFrame, evidence: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` riskiest flagged packages per ecosystem with their two strongest sentences."""
    w = Window.partitionBy("ecosystem").orderBy(F.col("risk_score").desc(), F.col("package_name").asc())
    top = scores.where("flagged").withColumn("leader_rank", F.row_number().over(w)).where(F.col("leader_rank") <= k)
    return top.join(top_sentences(evidence, 2), KEY, "left").select(
        "ecosystem",
        F.col("leader_rank").cast("int"),
        "package_name",
        F.round("risk_score", 1).alias("risk_score"),
        "severity_tier",
        "evidence",
    )


def tier_changes(history: DataFrame, week: dt.date) -> DataFrame:
    """Packages whose tier in ``week`` differs from the previous stored snapshot of the same methodology version.

    Weeks are numbered per methodology version (a window over the distinct
    weeks only), and the week's scores join the previous ones on the package
    key.  A single stored week gives no rows; repeated rows count once.
    """
    history = history.dropDuplicates(["methodology_version", "snapshot_week", *KEY])
    weeks = history.select("methodology_version", "snapshot_week").distinct()
    weeks = weeks.withColumn(
        "previous_week",
        F.lag("snapshot_week").over(Window.partitionBy("methodology_version").orderBy("snapshot_week")),
    ).where(F.col("previous_week").isNotNull())
    cur = history.where(F.col("snapshot_week") == date_lit(week)).join(weeks, ["methodology_version", "snapshot_week"])
    prev = history.select(
        "methodology_version",
        F.col("snapshot_week").alias("previous_week"),
        *KEY,
        F.col("severity_tier").alias("previous_tier"),
        F.col("risk_score").alias("previous_risk_score"),
    )
    return cur.join(prev, ["methodology_version", "previous_week", *KEY]).where(
        F.col("severity_tier") != F.col("previous_tier")
    ).select(
        "methodology_version", "snapshot_week", "previous_week", *KEY, "previous_tier", "severity_tier",
        "previous_risk_score", "risk_score",
    )


def signal_coverage(rollup: DataFrame, scores: DataFrame) -> DataFrame:
    """Repositories with usable commit and contributor signals, and packages and flags per confidence."""
    conf = scores.groupBy("confidence").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("flagged")).alias("matching")
    ).select(F.concat(F.lit("confidence:"), "confidence").alias("group_name"), "total", "matching")
    r = rollup.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("top_contributor_share_365d").alias("commit"),
        F.count("top_contributor_share_all_time").alias("contrib"),
    )
    rows = r.select(
        F.inline(
            F.array(
                F.struct(F.lit("commit_signal").alias("group_name"), F.col("n").alias("total"),
                         F.col("commit").alias("matching")),
                F.struct(F.lit("contributor_signal").alias("group_name"), F.col("n").alias("total"),
                         F.col("contrib").alias("matching")),
            )
        )
    )
    return conf.unionByName(rows).select("group_name", F.col("total").cast("long"), F.col("matching").cast("long"))
