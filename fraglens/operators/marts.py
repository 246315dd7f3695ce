"""Published marts: package dimension, evidence, findings, coverage and the export documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraglens.config import SIGNAL_ORDER, ScoringConfig
from fraglens.functions import date_lit, package_slug, registry_url
from fraglens.operators.joins import join_repositories

KEY = ["ecosystem", "package_name"]


def packages_current(registry: DataFrame, mapping: DataFrame, repos: DataFrame, eligibility: DataFrame,
                     cfg: ScoringConfig) -> DataFrame:
    """Dimension of every tracked package: registry facts, mapping, eligibility and repository facts."""
    r = repos.select(
        F.col("repo_url").alias("repository_url"),
        (F.col("is_archived") | F.col("is_disabled")).alias("_repo_closed"),
        "stars",
        "primary_language",
        "owner_login",
    )
    m = mapping.select(*KEY, "mapping_points", "mapping_bucket", "mapping_rationale")
    e = eligibility.select(*KEY, "is_eligible", "exclusion_reason", "is_reduced_confidence_age", "age_months")
    df = join_repositories(registry.join(m, KEY, "left").join(e, KEY, "left"), r)
    return df.select(
        "ecosystem",
        "package_name",
        package_slug("ecosystem", "package_name").alias("slug"),
        date_lit(cfg.snapshot_week).alias("snapshot_week"),
        F.lit(cfg.methodology_version).alias("methodology_version"),
        "first_release_date",
        "latest_release_date",
        "publisher",
        "homepage_url",
        "repository_url",
        "is_deprecated",
        (F.col("is_archived") | F.coalesce(F.col("_repo_closed"), F.lit(False))).alias("is_archived"),
        "is_stub_types",
        F.coalesce("mapping_points", F.lit(0)).cast("int").alias("mapping_points"),
        F.coalesce("mapping_bucket", F.lit("low")).alias("mapping_bucket"),
        "mapping_rationale",
        "is_eligible",
        "exclusion_reason",
        "is_reduced_confidence_age",
        "age_months",
        "stars",
        "primary_language",
        "owner_login",
    )


def _fmt(x: Column, digits: int) -> Column:
    """Fixed-point text without grouping separators."""
    return F.format_string(f"%.{digits}f", x)


def _fmt_trim(x: Column) -> Column:
    """One decimal without a trailing '.0'."""
    return F.regexp_replace(_fmt(x, 1), r"\.0$", "")


def _sentences(cfg: ScoringConfig, t: Column) -> dict[str, Column]:
    days_release = F.datediff(t, F.col("latest_release_date"))
    days_commit = F.datediff(t, F.col("last_commit_date"))
    last = F.coalesce(F.col("releases_last_365d"), F.lit(0))
    prior = F.col("releases_prior_365d")
    issues = F.coalesce(F.col("issues_opened_last_180d"), F.lit(0))
    med = F.col("median_time_to_first_response_days")
    all_share = F.col("top_contributor_share_all_time")
    recent_share = F.col("top_contributor_share_365d")
    return {
        "release_recency": F.when(
            days_release.isNull(), F.lit("No release date is known for this package.")
        ).otherwise(F.format_string("The latest release was %d days before the snapshot.", days_release)),
        "commit_recency": F.when(
            days_commit.isNull(), F.lit("No commit in the last year was found for the repository.")
        ).otherwise(F.format_string("The latest commit was %d days before the snapshot.", days_commit)),
        "release_cadence_decay": F.when(
            prior.isNull() | (prior < cfg.min_prior_releases),
            F.lit("Too few releases in the prior year to judge a slowdown."),
        ).otherwise(
            F.format_string("%d releases in the last year against %d in the year before.", last, prior)
        ),
        "issue_responsiveness": F.when(
            issues < cfg.min_issues,
            F.format_string("Only %d outside issues in 180 days, too few to judge responsiveness.", issues),
        ).when(
            med.isNull(), F.format_string("None of %d outside issues in 180 days got a maintainer reply.", issues)
        ).otherwise(
            F.concat(
                F.lit("Median first maintainer reply took "), _fmt_trim(med),
                F.format_string(" days across %d outside issues.", issues),
            )
        ),
        "all_time_contribution_concentration": F.when(
            all_share.isNull(), F.lit("No contributor history is available.")
        ).otherwise(
            F.concat(
                F.lit("The top contributor made "), _fmt(all_share * 100, 1),
                F.format_string("%% of all contributions among %d contributors.",
                                F.coalesce(F.col("contributors_all_time"), F.lit(0))),
            )
        ),
        "recent_commit_concentration_365d": F.when(
            recent_share.isNull(), F.lit("No attributed commits in the last year.")
        ).otherwise(
            F.concat(
                F.lit("The top author made "), _fmt(recent_share * 100, 1),
                F.format_string("%% of last-year commits among %d authors.",
                                F.coalesce(F.col("unique_contributors_last_365d"), F.lit(0))),
            )
        ),
        "openssf_scorecard": F.when(
            F.col("aggregate_score").isNull(), F.lit("No OpenSSF Scorecard result is available.")
        ).otherwise(F.concat(F.lit("OpenSSF Scorecard rates the repository "), _fmt(F.col("aggregate_score"), 1),
                             F.lit(" out of 10."))),
    }


def package_evidence(fragility: DataFrame, registry: DataFrame, rollup: DataFrame, scorecards: DataFrame,
                     cfg: ScoringConfig) -> DataFrame:
    """Seven rows per tracked package: signal, its unweighted contribution and an explaining sentence.

    One ``inline`` of a seven-element array unpivots the joined row, so the
    joins run once instead of once per signal.
    """
    t = date_lit(cfg.snapshot_week)
    r = rollup.withColumnRenamed("repo_url", "repository_url").drop("latest_release_date")
    s = scorecards.select(F.col("repo_url").alias("repository_url"), "aggregate_score")
    df = join_repositories(fragility.join(registry.select(*KEY, "repository_url", "latest_release_date"), KEY, "left"), r, s)
    text = _sentences(cfg, t)
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("signal_name"),
                F.lit(i).alias("signal_order"),
                F.col(n).alias("contribution"),
                text[n].alias("evidence"),
            )
            for i, n in enumerate(SIGNAL_ORDER)
        ]
    )
    return df.select(*KEY, F.inline(rows)).select(
        *KEY, "signal_name", "signal_order", "contribution", "evidence", t.alias("snapshot_week")
    )


def primary_findings(fragility: DataFrame) -> DataFrame:
    """The strongest signal per package; ties go to the earlier signal in signal order."""
    best = F.greatest(
        *[F.struct(F.col(n).alias("v"), F.lit(-i).alias("o"), F.lit(n).alias("n")) for i, n in enumerate(SIGNAL_ORDER)]
    )
    return fragility.select(*KEY, best.alias("b")).select(
        *KEY, F.col("b.n").alias("signal_name"), F.col("b.v").alias("contribution")
    )


def weekly_findings(scores: DataFrame, primary: DataFrame, k: int = 5) -> DataFrame:
    """Round-robin top-k of flagged packages: rank within ecosystem, then risk, then ecosystem.

    Only the first ``k`` per ecosystem can reach the overall top ``k``; the
    ``row_number() <= k`` filter plans as a per-partition group limit.
    """
    f = scores.where("flagged").select(
        "snapshot_week", *KEY, F.round("risk_score", 4).alias("risk_score"), "severity_tier"
    )
    w = Window.partitionBy("ecosystem").orderBy(F.col("risk_score").desc(), F.col("package_name").asc())
    f = f.withColumn("_eco_rank", F.row_number().over(w)).where(F.col("_eco_rank") <= k)
    order = [F.col("_eco_rank").asc(), F.col("risk_score").desc(), F.col("ecosystem").asc()]
    top = f.orderBy(*order).limit(k)
    top = top.withColumn("finding_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.join(primary.select(*KEY, "signal_name"), KEY, "left").select(
        "finding_rank",
        "snapshot_week",
        *KEY,
        package_slug("ecosystem", "package_name").alias("slug"),
        "severity_tier",
        "risk_score",
        "signal_name",
    )


def coverage_summary(packages: DataFrame, scores: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Per ecosystem: tracked, eligible, flagged and excluded counts by reason."""
    reason = F.col("exclusion_reason")
    p = packages.groupBy("ecosystem").agg(
        F.count(F.lit(1)).alias("tracked"),
        F.count_if(F.col("is_eligible")).alias("eligible"),
        F.count_if(reason == "unmappable").alias("excluded_unmappable"),
        F.count_if(reason == "archived_deprecated").alias("excluded_archived"),
        F.count_if(reason == "too_new").alias("excluded_too_new"),
        F.count_if(reason == "stub_types").alias("excluded_stub_types"),
    )
    f = scores.groupBy("ecosystem").agg(F.count_if(F.col("flagged")).alias("flagged"))
    return p.join(f, "ecosystem", "left").select(
        "ecosystem",
        date_lit(cfg.snapshot_week).alias("snapshot_week"),
        F.lit(cfg.methodology_version).alias("methodology_version"),
        F.col("tracked").cast("long"),
        F.col("eligible").cast("long"),
        F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"),
        *[F.col(c).cast("long") for c in
          ("excluded_unmappable", "excluded_archived", "excluded_too_new", "excluded_stub_types")],
    )


def leaderboard(scores: DataFrame, primary: DataFrame) -> DataFrame:
    """Every scored package with slug and primary finding, scores at 4 dp."""
    return scores.join(primary.select(*KEY, "signal_name"), KEY, "left").select(
        *KEY,
        package_slug("ecosystem", "package_name").alias("slug"),
        F.col("importance_rank_within_ecosystem").alias("rank_within_ecosystem"),
        F.round("importance_score", 4).alias("importance_score"),
        F.round("fragility_score", 4).alias("fragility_score"),
        F.round("risk_score", 4).alias("risk_score"),
        F.round("importance_percentile_within_eligible", 4).alias("importance_percentile"),
        "severity_tier",
        "confidence",
        "flagged",
        "signals_above_threshold",
        "signal_name",
    )


def importance_bands(board: DataFrame) -> DataFrame:
    """Importance band and strong-signal count per leaderboard row."""
    p = F.col("importance_percentile")
    band = (
        F.when(p >= 90, F.lit("top_10")).when(p >= 75, F.lit("top_25")).when(p >= 50, F.lit("top_50"))
        .otherwise(F.lit("below_50"))
    )
    return board.select(
        *KEY,
        band.alias("importance_band"),
        F.col("signals_above_threshold").cast("int").alias("strong_signals"),
        (F.col("severity_tier") == "Unrated").alias("low_evidence"),
    )


def leaderboard_search(board: DataFrame, text: str, ecosystem: str) -> DataFrame:
    """Leaderboard rows of one ecosystem whose name or tier contains ``text``, case ignored."""
    q = F.lit(text.lower())
    hit = F.lower("package_name").contains(q) | F.lower("severity_tier").contains(q)
    return board.where((F.col("ecosystem") == ecosystem) & hit).select(
        *KEY, "rank_within_ecosystem", "severity_tier", "risk_score"
    )


def package_details(packages: DataFrame, scores: DataFrame, evidence: DataFrame, rollup: DataFrame) -> DataFrame:
    """One nested record per tracked package, as published.

    Signals are gathered per package with ``collect_list`` (seven per
    package, so each group is bounded) and sorted by contribution, then
    signal order.  Unscored packages get Unrated, low, false and 0.0.
    """
    sig = evidence.groupBy(*KEY).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    (-F.col("contribution")).alias("_neg"),
                    F.col("signal_order").alias("_order"),
                    "signal_name",
                    F.round("contribution", 4).alias("contribution"),
                    "evidence",
                )
            )
        ).alias("_signals")
    )
    sig = sig.select(
        *KEY,
        F.transform(
            "_signals",
            lambda s: F.struct(s["signal_name"].alias("signal_name"), s["contribution"].alias("contribution"),
                               s["evidence"].alias("evidence")),
        ).alias("signals"),
    )
    sc = scores.select(
        *KEY, "severity_tier", "confidence", "flagged", "importance_score", "fragility_score", "risk_score",
        "importance_rank_within_ecosystem",
    )
    commits = rollup.select(F.col("repo_url").alias("repository_url"), "last_commit_date")
    df = join_repositories(packages.join(sc, KEY, "left").join(sig, KEY, "left"), commits)
    rationale = F.when(
        F.coalesce(F.col("mapping_rationale"), F.lit("")) == "", F.array().cast("array<string>")
    ).otherwise(F.split("mapping_rationale", ", "))
    return df.select(
        *KEY,
        "slug",
        "snapshot_week",
        "methodology_version",
        registry_url("ecosystem", "package_name").alias("registry_url"),
        "repository_url",
        F.struct(
            F.col("mapping_points").alias("points"),
            F.col("mapping_bucket").alias("bucket"),
            rationale.alias("rationale"),
        ).alias("mapping"),
        "is_eligible",
        "exclusion_reason",
        F.coalesce("severity_tier", F.lit("Unrated")).alias("severity_tier"),
        F.coalesce("confidence", F.lit("low")).alias("confidence"),
        F.coalesce("flagged", F.lit(False)).alias("flagged"),
        F.round(F.coalesce("importance_score", F.lit(0.0)), 4).alias("importance_score"),
        F.round(F.coalesce("fragility_score", F.lit(0.0)), 4).alias("fragility_score"),
        F.round(F.coalesce("risk_score", F.lit(0.0)), 4).alias("risk_score"),
        F.col("importance_rank_within_ecosystem").alias("rank_within_ecosystem"),
        F.coalesce("signals", F.array().cast(
            "array<struct<signal_name:string,contribution:double,evidence:string>>")).alias("signals"),
        "last_commit_date",
    )


def render_json(df: DataFrame, key: list[str]) -> DataFrame:
    """Key columns plus the whole row as one JSON document (explicit nulls)."""
    return df.select(*key, F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("document"))


def weekly_summary(findings: DataFrame, coverage: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """The week's summary: total flagged, per-ecosystem map, the findings and a headline."""
    per_eco = coverage.agg(
        F.sum("flagged").alias("total_flagged"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("ecosystem", "flagged")))).alias("by_ecosystem"),
    )
    fl = findings.agg(
        F.array_sort(F.collect_list(F.struct("finding_rank", "ecosystem", "package_name", "slug", "severity_tier",
                                             "risk_score", "signal_name"))).alias("findings")
    )
    n = F.coalesce(F.col("total_flagged"), F.lit(0))
    headline = (
        F.when(n == 0, F.lit("No packages met the conservative flag gate this week."))
        .when(n == 1, F.lit("1 package met the conservative flag gate this week."))
        .otherwise(F.format_string("%d packages met the conservative flag gate this week.", n))
    )
    return per_eco.select(
        date_lit(cfg.snapshot_week).alias("snapshot_week"),
        F.lit(cfg.methodology_version).alias("methodology_version"),
        n.cast("long").alias("total_flagged"),
        F.to_json("by_ecosystem").alias("flagged_by_ecosystem"),
        F.to_json(F.coalesce(fl.select("findings").scalar(), F.array())).alias("findings"),
        headline.alias("headline"),
    )


def snapshot_metadata(packages: DataFrame, health: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Package counts per ecosystem with the sorted 'source:status' list of this week."""
    statuses = health.select(F.sort_array(F.collect_list(F.concat_ws(":", "source_name", "status"))).alias("s"))
    counts = packages.groupBy("ecosystem").agg(F.count(F.lit(1)).alias("package_count"))
    return counts.select(
        "ecosystem",
        date_lit(cfg.snapshot_week).alias("snapshot_week"),
        F.col("package_count").cast("long"),
        statuses.select("s").scalar().alias("source_statuses"),
    )
