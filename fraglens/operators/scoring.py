"""Mapping, eligibility, importance, fragility, risk, tiers, ranks and the flag gate.

Decisions use unrounded doubles; scores are rounded only on output.  The
package-level tables are bounded by the number of registry packages, not by
the event volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraglens.config import MAPPING_RULES, MONOREPO_NOTE, SIGNAL_ORDER, TIER_ORDER, ScoringConfig
from fraglens.functions import date_lit, ordinal, ramp
from fraglens.operators.joins import join_repositories, join_shared_values
from fraglens.operators.ranking import count_below_within, row_number_within

KEY = ["ecosystem", "package_name"]


def repo_mapping(registry: DataFrame, repos: DataFrame, deps: DataFrame, scorecards: DataFrame,
                 cfg: ScoringConfig) -> DataFrame:
    """Points for how surely each package maps to its repository, with bucket and rationale."""
    r = repos.select(
        F.col("repo_url").alias("repository_url"),
        F.lit(True).alias("_in_repos"),
        F.col("manifest_count").alias("_manifests"),
        F.col("owner_login").alias("_owner"),
    )
    d = deps.select(*KEY, F.col("source_repo_url").alias("_dep_url"))
    s = scorecards.select(F.col("repo_url").alias("repository_url"), F.lit(True).alias("_in_scorecards"))
    df = join_repositories(registry.join(d, KEY, "left"), r, s)
    u = F.col("repository_url")
    owner, pub = F.lower("_owner"), F.lower("publisher")
    fired = [
        F.coalesce(F.col("_in_repos"), F.lit(False)),
        F.coalesce(F.col("homepage_url").startswith(u), F.lit(False)),
        F.coalesce(F.col("_manifests") > 0, F.lit(False)),
        F.coalesce(F.col("_dep_url") == u, F.lit(False)),
        F.coalesce(F.col("_in_scorecards"), F.lit(False)),
        F.coalesce(owner.contains(pub) | pub.contains(owner), F.lit(False)),
    ]
    fired = [u.isNotNull() & f for f in fired]
    points = None
    for f, (_, p) in zip(fired, MAPPING_RULES):
        term = F.when(f, F.lit(p)).otherwise(F.lit(0))
        points = term if points is None else points + term
    mono = F.coalesce(F.col("_manifests") >= cfg.monorepo_manifests, F.lit(False))
    df = df.select(*KEY, "repository_url", points.alias("mapping_points"), mono.alias("is_monorepo"),
                   *[f.alias(f"_r{i}") for i, f in enumerate(fired)])
    eff = F.when(F.col("is_monorepo") & (F.col("mapping_points") >= cfg.bucket_high), F.lit(cfg.monorepo_cap)).otherwise(
        F.col("mapping_points")
    )
    labels = [F.when(F.col(f"_r{i}"), F.lit(f"{name}(+{p})")) for i, (name, p) in enumerate(MAPPING_RULES)]
    labels.append(F.when(F.col("is_monorepo"), F.lit(MONOREPO_NOTE)))
    return df.select(
        *KEY,
        "repository_url",
        F.col("mapping_points").cast("int").alias("mapping_points"),
        eff.cast("int").alias("effective_points"),
        F.when(eff >= cfg.bucket_high, F.lit("high")).when(eff >= cfg.bucket_medium, F.lit("medium")).otherwise(
            F.lit("low")
        ).alias("mapping_bucket"),
        F.array_join(F.array_compact(F.array(*labels)), ", ").alias("mapping_rationale"),
        "is_monorepo",
    )


def package_eligibility(registry: DataFrame, mapping: DataFrame, repos: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Exclusion reason (first match wins) and age in months per tracked package."""
    t = date_lit(cfg.snapshot_week)
    r = repos.select(
        F.col("repo_url").alias("repository_url"),
        (F.col("is_archived") | F.col("is_disabled")).alias("_repo_closed"),
    )
    m = mapping.select(*KEY, "mapping_bucket")
    df = join_repositories(registry.join(m, KEY, "left"), r)
    age = F.datediff(t, F.col("first_release_date")) / F.lit(cfg.days_per_month)
    df = df.withColumn("age_months", age)
    a = F.col("age_months")
    closed = F.col("is_deprecated") | F.col("is_archived") | F.coalesce(F.col("_repo_closed"), F.lit(False))
    reason = (
        F.when(F.col("is_stub_types"), F.lit("stub_types"))
        .when(F.coalesce(a < cfg.min_age_months, F.lit(False)), F.lit("too_new"))
        .when(F.coalesce(closed, F.lit(False)), F.lit("archived_deprecated"))
        .when(F.coalesce(F.col("mapping_bucket"), F.lit("low")) == "low", F.lit("unmappable"))
    )
    return df.select(
        *KEY,
        t.alias("snapshot_week"),
        "age_months",
        reason.isNull().alias("is_eligible"),
        reason.alias("exclusion_reason"),
        F.coalesce((a >= cfg.min_age_months) & (a < cfg.reduced_confidence_age_months), F.lit(False)).alias(
            "is_reduced_confidence_age"
        ),
    )


def _log_volume(c: Column) -> Column:
    return F.when(c.isNotNull(), F.ln(F.lit(1.0) + F.greatest(c.cast("double"), F.lit(0.0))))


def importance_inputs(registry: DataFrame, deps: DataFrame, vulns: DataFrame) -> DataFrame:
    """Log-scaled downloads, dependency reach and security exposure; unknown reach stays NULL."""
    df = (
        registry.select(*KEY, "downloads_90d")
        .join(deps.select(*KEY, "dependent_count", "transitive_vuln_count"), KEY, "left")
        .join(vulns.select(*KEY, "direct_vuln_count"), KEY, "left")
    )
    exposure = F.coalesce("transitive_vuln_count", F.lit(0)) + F.coalesce("direct_vuln_count", F.lit(0))
    df = df.withColumn("security_exposure_count", exposure.cast("long"))
    return df.select(
        *KEY,
        "downloads_90d",
        "dependent_count",
        "security_exposure_count",
        _log_volume(F.col("downloads_90d")).alias("log_download_volume"),
        _log_volume(F.col("dependent_count")).alias("log_dependency_reach"),
        _log_volume(F.col("security_exposure_count")).alias("log_security_exposure"),
    )


def percentile_table(df: DataFrame, value: str, out: str, by: str = "ecosystem") -> DataFrame:
    """(``by``, ``value``, ``out``, ``ties``): percentile (rank - 1) / (n - 1) x 100 of each non-NULL value in its cohort.

    Ties share the lowest rank; a lone value scores 0.  Rows are first
    counted per (cohort, value), so ties collapse and the counts combine
    map-side.  The number of rows below each value comes from a running
    count over the globally sorted distinct values (see ``ranking``), so a
    large cohort is not sorted in one task.
    """
    vc = df.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    vc = count_below_within(vc, [by], value, "_c")
    pct = F.when(F.col("_n") > 1, F.col("_below") / (F.col("_n") - 1) * F.lit(100.0)).otherwise(F.lit(0.0))
    return vc.select(by, value, pct.alias(out), F.col("_c").alias("ties"))


def cohort_percentile(df: DataFrame, value: str, out: str, by: str = "ecosystem") -> DataFrame:
    """``df`` with the percentile of ``value`` within ``by`` joined back on (cohort, value); NULL stays NULL."""
    return join_shared_values(df, percentile_table(df, value, out, by), by, value, out, "ties", F.col("package_name"))


def cohort_percentiles(inputs: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Per-ecosystem percentiles of the three importance inputs among eligible packages.

    The three inputs are stacked into one long table keyed by (ecosystem,
    input), so a single sort ranks all of them; the percentiles pivot back to
    one row per package with a grouped ``max`` per input.
    """
    df = inputs.join(eligibility.where("is_eligible").select(*KEY), KEY, "left_semi")
    columns = [
        ("log_dependency_reach", "reach_percentile"),
        ("log_download_volume", "downloads_percentile"),
        ("log_security_exposure", "exposure_percentile"),
    ]
    stacked = df.select(
        *KEY,
        F.inline(F.array(*[F.struct(F.lit(name).alias("input"), F.col(value).alias("value")) for value, name in columns])),
    )
    ranked = stacked.select(F.concat_ws("/", "ecosystem", "input").alias("cohort"), *KEY, "input", "value")
    pct = percentile_table(ranked, "value", "pct", by="cohort")
    joined = join_shared_values(ranked, pct, "cohort", "value", "pct", "ties", F.col("package_name"))
    return joined.groupBy(*KEY).agg(
        *[F.max(F.when(F.col("input") == name, F.col("pct"))).alias(name) for _, name in columns]
    )


def importance_scores(percentiles: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Weighted mean of the percentiles present (0 if none) and its percentile in the ecosystem."""
    parts = [
        ("reach_percentile", cfg.weight_reach),
        ("downloads_percentile", cfg.weight_downloads),
        ("exposure_percentile", cfg.weight_exposure),
    ]
    num = None
    den = None
    for c, w in parts:
        n = F.coalesce(F.lit(w) * F.col(c), F.lit(0.0))
        d = F.when(F.col(c).isNotNull(), F.lit(w)).otherwise(F.lit(0.0))
        num = n if num is None else num + n
        den = d if den is None else den + d
    score = F.when(den > 0, num / den).otherwise(F.lit(0.0))
    df = percentiles.select(*KEY, score.alias("importance_score"))
    df = cohort_percentile(df, "importance_score", "importance_percentile_within_eligible")
    return df.select(*KEY, "importance_score", "importance_percentile_within_eligible")


def midrank_percentiles(registry: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Mean-rank percentile of downloads: ties share their mean rank, values <= 0 all tie.

    (count below + (ties - 1) / 2) / (n - 1) x 100, 4 dp; a lone package scores 100.
    """
    df = registry.join(eligibility.where("is_eligible").select(*KEY), KEY, "left_semi").select(
        *KEY,
        F.when(F.col("downloads_90d") <= 0, F.lit(0.0))
        .otherwise(F.ln(F.lit(1.0) + F.col("downloads_90d").cast("double")))
        .alias("x"),
    )
    vc = df.where(F.col("x").isNotNull()).groupBy("ecosystem", "x").agg(F.count(F.lit(1)).alias("_t"))
    vc = count_below_within(vc, ["ecosystem"], "x", "_t")
    pct = F.when(F.col("_n") == 1, F.lit(100.0)).otherwise(
        F.round((F.col("_below") + (F.col("_t") - 1) / F.lit(2.0)) / (F.col("_n") - 1) * F.lit(100.0), 4)
    )
    out = "downloads_midrank_percentile"
    ranked = vc.select("ecosystem", "x", pct.alias(out), "_t")
    return join_shared_values(df, ranked, "ecosystem", "x", out, "_t", F.col("package_name")).select(*KEY, out)


def fragility_signals(registry: DataFrame, rollup: DataFrame, scorecards: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Seven 0-100 signals and their weighted sum; missing data scores 0."""
    t = date_lit(cfg.snapshot_week)
    r = rollup.withColumnRenamed("repo_url", "repository_url").drop("latest_release_date")
    s = scorecards.select(F.col("repo_url").alias("repository_url"), "aggregate_score")
    df = join_repositories(registry.select(*KEY, "repository_url", "latest_release_date"), r, s)
    last = F.coalesce(F.col("releases_last_365d"), F.lit(0))
    prior = F.col("releases_prior_365d")
    decay = F.when(
        prior.isNull() | (prior < cfg.min_prior_releases) | (last >= prior), F.lit(0.0)
    ).otherwise(F.lit(100.0) * (F.lit(1.0) - last / prior))
    issues = F.when(
        F.coalesce(F.col("issues_opened_last_180d"), F.lit(0)) < cfg.min_issues, F.lit(0.0)
    ).otherwise(ramp("median_time_to_first_response_days", *cfg.issue_median_ramp))
    score = F.col("aggregate_score")
    scorecard = F.when(score.isNull(), F.lit(0.0)).otherwise(
        F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(10.0) * score))
    )
    signals = {
        "release_recency": ramp(F.datediff(t, F.col("latest_release_date")), *cfg.release_days_ramp),
        "commit_recency": ramp(F.datediff(t, F.col("last_commit_date")), *cfg.commit_days_ramp),
        "release_cadence_decay": decay,
        "issue_responsiveness": issues,
        "all_time_contribution_concentration": ramp("top_contributor_share_all_time", *cfg.share_ramp),
        "recent_commit_concentration_365d": ramp("top_contributor_share_365d", *cfg.share_ramp),
        "openssf_scorecard": scorecard,
    }
    df = df.select(*KEY, *[signals[n].cast("double").alias(n) for n in SIGNAL_ORDER])
    total = None
    for n, w in zip(SIGNAL_ORDER, cfg.fragility_weights):
        term = F.lit(w) * F.col(n)
        total = term if total is None else total + term
    return df.withColumn("fragility_score", total)


def signal_counts(df: DataFrame, threshold: float) -> DataFrame:
    strong = [(F.col(n) >= threshold).cast("int") for n in SIGNAL_ORDER]
    total = strong[0]
    for s in strong[1:]:
        total = total + s
    non_paired = strong[1]
    for s in strong[2:]:
        non_paired = non_paired + s
    return df.withColumn("signals_above_threshold", total.cast("int")).withColumn(
        "non_paired_signals_above_threshold", non_paired.cast("int")
    )


def grade(df: DataFrame, health: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Adds confidence, from mapping_bucket, is_reduced_confidence_age and source health, and the tier of risk_score.

    ``health`` is the one-row health roll-up; its two counts enter as scalar
    subqueries, evaluated once before the main plan runs.
    """
    u = F.coalesce(health.select("unhealthy_sources").scalar(), F.lit(0))
    c = F.coalesce(health.select("critical_unhealthy_sources").scalar(), F.lit(0))
    bucket = F.col("mapping_bucket")
    conf = (
        F.when((c > 0) | (u > 1), F.lit("low"))
        .when((bucket == "high") & ~F.col("is_reduced_confidence_age") & (u == 0), F.lit("high"))
        .when(bucket.isin("high", "medium"), F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    risk = F.col("risk_score")
    tier = (
        F.when(F.col("confidence") == "low", F.lit("Unrated"))
        .when(risk < cfg.tier_watch, F.lit("Stable"))
        .when(risk < cfg.tier_elevated, F.lit("Watch"))
        .when(risk < cfg.tier_high, F.lit("Elevated"))
        .when(risk < cfg.tier_critical, F.lit("High"))
        .otherwise(F.lit("Critical"))
    )
    return df.withColumn("confidence", conf).withColumn("severity_tier", tier)


def risk_tiers(importance: DataFrame, fragility: DataFrame, mapping: DataFrame, eligibility: DataFrame,
               health: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Risk = importance x fragility / 100 with its confidence and tier (see ``grade``) and counts of strong signals."""
    df = (
        eligibility.where("is_eligible")
        .select(*KEY, "is_reduced_confidence_age")
        .join(importance.select(*KEY, "importance_score"), KEY, "left")
        .join(fragility, KEY, "left")
        .join(mapping.select(*KEY, "mapping_bucket"), KEY, "left")
    )
    df = df.withColumn("risk_score", F.col("importance_score") * F.col("fragility_score") / F.lit(100.0))
    df = signal_counts(grade(df, health, cfg), cfg.signal_threshold)
    return df.select(
        *KEY,
        "risk_score",
        "confidence",
        "severity_tier",
        "signals_above_threshold",
        "non_paired_signals_above_threshold",
        "importance_score",
        "fragility_score",
    )


def risk_rank(tiers: DataFrame) -> DataFrame:
    """Row number per ecosystem by tier (Critical first), risk, importance, then name.

    Numbered over one global sort (see ``ranking``), so the largest
    ecosystem is not ranked in a single task.
    """
    order = [
        ordinal("severity_tier", TIER_ORDER).asc_nulls_last(),
        F.col("risk_score").desc_nulls_last(),
        F.col("importance_score").desc_nulls_last(),
        F.col("package_name").asc(),
    ]
    ranked = row_number_within(tiers.select(*KEY, "severity_tier", "risk_score", "importance_score"), ["ecosystem"],
                               order, "importance_rank_within_ecosystem")
    return ranked.select(*KEY, "importance_rank_within_ecosystem")


FLAG_REASONS = (
    "not_eligible",
    "risk_below_min",
    "tier_not_allowed",
    "confidence_too_low",
    "insufficient_fragility_signals",
    "importance_below_gate",
)


def flag_gates(cfg: ScoringConfig) -> list[Column]:
    """The conditions that a flagged package meets, in the order of FLAG_REASONS."""
    return [
        F.coalesce(F.col("is_eligible"), F.lit(False)),
        F.coalesce(F.col("risk_score") >= cfg.min_risk, F.lit(False)),
        F.coalesce(F.col("severity_tier").isin(*cfg.flag_tiers), F.lit(False)),
        F.coalesce(F.col("confidence").isin(*cfg.flag_confidence), F.lit(False)),
        F.coalesce(
            (F.col("signals_above_threshold") >= cfg.min_strong_signals)
            & (F.col("non_paired_signals_above_threshold") >= cfg.min_non_release_signals),
            F.lit(False),
        ),
        F.coalesce(F.col("importance_percentile_within_eligible") >= cfg.min_importance_percentile, F.lit(False)),
    ]


def flag_decisions(registry: DataFrame, eligibility: DataFrame, tiers: DataFrame, importance: DataFrame,
                   cfg: ScoringConfig) -> DataFrame:
    """The conservative flag gate for every tracked package and the first gate it fails."""
    df = (
        registry.select(*KEY)
        .join(eligibility.select(*KEY, "is_eligible"), KEY, "left")
        .join(tiers.drop("importance_score"), KEY, "left")
        .join(importance.select(*KEY, "importance_percentile_within_eligible"), KEY, "left")
    )
    gates = flag_gates(cfg)
    reason = None
    for g, name in zip(gates, FLAG_REASONS):
        reason = F.when(~g, F.lit(name)) if reason is None else reason.when(~g, F.lit(name))
    flagged = gates[0]
    for g in gates[1:]:
        flagged = flagged & g
    return df.select(*KEY, flagged.alias("flagged"), reason.alias("flag_reason"))


SCORE_COLUMNS = (
    "snapshot_week",
    "methodology_version",
    "ecosystem",
    "package_name",
    "importance_score",
    "fragility_score",
    "risk_score",
    "severity_tier",
    "flagged",
    "confidence",
    "importance_rank_within_ecosystem",
    "importance_percentile_within_eligible",
    "signals_above_threshold",
    "non_paired_signals_above_threshold",
)


def package_scores_unrounded(tiers: DataFrame, ranks: DataFrame, importance: DataFrame, flags: DataFrame,
                             cfg: ScoringConfig) -> DataFrame:
    """The score table with unrounded values (for decisions downstream)."""
    return (
        tiers.join(ranks, KEY)
        .join(importance.select(*KEY, "importance_percentile_within_eligible"), KEY, "left")
        .join(flags.select(*KEY, "flagged"), KEY, "left")
        .select(
            date_lit(cfg.snapshot_week).alias("snapshot_week"),
            F.lit(cfg.methodology_version).alias("methodology_version"),
            *[c for c in SCORE_COLUMNS if c not in ("snapshot_week", "methodology_version")],
        )
    )


def round_scores(scores: DataFrame) -> DataFrame:
    """Round the scores and the percentile to 4 decimals for output."""
    cols = ("importance_score", "fragility_score", "risk_score", "importance_percentile_within_eligible")
    return scores.select(*[F.round(c, 4).alias(c) if c in cols else F.col(c) for c in scores.columns])
