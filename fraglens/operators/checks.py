"""Data-quality checks.  Each returns rows of (table_name, check_name, violations).

A check passes when its violation count is 0.  Every check is one
aggregation (``count_if`` over the table), so all rules of a table are
counted in a single pass; NULLs pass unless the rule is about presence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraglens.config import TIER_ORDER

KEY = ["ecosystem", "package_name"]
CHECK_SCHEMA = "table_name string, check_name string, violations bigint"


def _checks(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Count the rows failing each predicate in one aggregation and emit one row per rule."""
    agg = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_c{i}") for i, (_, pred) in enumerate(rules)])
    rows = F.array(
        *[
            F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                     F.col(f"_c{i}").cast("long").alias("violations"))
            for i, (name, _) in enumerate(rules)
        ]
    )
    return agg.select(F.inline(rows))


def check_not_null(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    return _checks(df, table, [(f"not_null:{c}", F.col(c).isNull()) for c in cols])


def check_unique(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Rows beyond the first per key."""
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.col("n") - 1).alias("v"))
    return dup.select(F.lit(table).alias("table_name"), F.lit("unique:" + ",".join(key)).alias("check_name"),
                      F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))


def check_accepted_values(df: DataFrame, table: str, col: str, values: list[str]) -> DataFrame:
    return _checks(df, table, [(f"accepted_values:{col}", F.col(col).isNotNull() & ~F.col(col).isin(*values))])


def check_sign(df: DataFrame, table: str, col: str, strict: bool = False) -> DataFrame:
    pred = F.col(col) <= 0 if strict else F.col(col) < 0
    return _checks(df, table, [(("positive:" if strict else "non_negative:") + col, pred)])


def score_invariant_checks(scores: DataFrame) -> DataFrame:
    """Nine rules over the score table, always all nine rows."""
    f = F.col("flagged")
    def out_of_range(c: str) -> Column:
        return (F.col(c) < 0) | (F.col(c) > 100)

    rules = [
        ("flagged_low_confidence", f & (F.col("confidence") == "low")),
        ("flagged_few_signals", f & (F.col("signals_above_threshold") < 2)),
        ("flagged_no_non_release_signal", f & (F.col("non_paired_signals_above_threshold") < 1)),
        ("flagged_risk_below_30", f & (F.col("risk_score") < 30)),
        ("flagged_importance_below_75", f & (F.col("importance_percentile_within_eligible") < 75)),
        ("unrated_not_low", (F.col("severity_tier") == "Unrated") != (F.col("confidence") == "low")),
        ("score_out_of_range", out_of_range("importance_score") | out_of_range("fragility_score") | out_of_range("risk_score")
         | out_of_range("importance_percentile_within_eligible")),
        ("missing_version", F.col("methodology_version").isNull()),
        ("missing_week", F.col("snapshot_week").isNull()),
    ]
    return _checks(scores, "package_scores", rules)


def package_invariant_checks(packages: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Rules over the package dimension and the scorecard rows, always all eight rows."""
    rules = [
        ("missing_week", F.col("snapshot_week").isNull()),
        ("missing_version", F.col("methodology_version").isNull()),
        ("release_order", F.col("first_release_date") > F.col("latest_release_date")),
        ("slug_prefix", ~F.col("slug").startswith(F.concat("ecosystem", F.lit("-")))),
        ("eligible_reason_mismatch", F.col("is_eligible") != F.col("exclusion_reason").isNull()),
        ("negative_age", F.col("age_months") < 0),
    ]
    main = _checks(packages, "packages_current", rules)
    dup = check_unique(packages, "packages_current", KEY).select(
        "table_name", F.lit("duplicate_key").alias("check_name"), "violations"
    )
    sc = _checks(scorecards, "scorecard", [
        ("scorecard_without_date", F.col("aggregate_score").isNotNull() & F.col("scorecard_date").isNull())
    ])
    return main.unionByName(dup).unionByName(sc)


def evidence_completeness_check(evidence: DataFrame) -> DataFrame:
    """Packages without exactly seven distinct signals, and contributions outside 0..100."""
    per_pkg = evidence.groupBy(*KEY).agg(F.count_distinct("signal_name").alias("n"))
    wrong = per_pkg.agg(F.count_if(F.col("n") != 7).cast("long").alias("violations")).select(
        F.lit("package_evidence").alias("table_name"), F.lit("seven_signals_per_package").alias("check_name"),
        "violations",
    )
    rng = _checks(evidence, "package_evidence", [
        ("contribution_out_of_range", (F.col("contribution") < 0) | (F.col("contribution") > 100)),
        ("contribution_missing", F.col("contribution").isNull()),
    ])
    return wrong.unionByName(rng)


def findings_sequence_check(findings: DataFrame, k: int = 5) -> DataFrame:
    """At most ``k`` rows, ranked 1..N without gaps."""
    w = Window.orderBy("finding_rank")
    pos = findings.select("finding_rank", F.row_number().over(w).alias("_pos"))
    agg = pos.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("finding_rank") != F.col("_pos")).alias("gaps"))
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("weekly_findings").alias("table_name"), F.lit("too_many_rows").alias("check_name"),
                         F.greatest(F.col("n") - k, F.lit(0)).cast("long").alias("violations")),
                F.struct(F.lit("weekly_findings").alias("table_name"), F.lit("rank_gaps").alias("check_name"),
                         F.col("gaps").cast("long").alias("violations")),
            )
        )
    )


def cross_table_checks(scores: DataFrame, packages: DataFrame, importance_inputs: DataFrame) -> DataFrame:
    """Flagged packages must be eligible; unknown reach must stay unknown downstream."""
    flagged = scores.where("flagged").select(*KEY).join(packages.select(*KEY, "is_eligible"), KEY, "left")
    a = flagged.agg(F.count_if(~F.coalesce(F.col("is_eligible"), F.lit(False))).cast("long").alias("violations"))
    a = a.select(F.lit("package_scores").alias("table_name"), F.lit("flagged_not_eligible").alias("check_name"),
                 "violations")
    b = _checks(importance_inputs, "importance_inputs", [
        ("reach_filled_in", F.col("dependent_count").isNull() & F.col("log_dependency_reach").isNotNull())
    ])
    return a.unionByName(b)


def min_cohort_check(scores: DataFrame, required: tuple[str, ...] = ("npm", "pypi"), n: int = 50) -> DataFrame:
    """Each required ecosystem needs at least ``n`` scored packages; an absent one fails."""
    spark = scores.sparkSession
    req = spark.createDataFrame([(e,) for e in required], "ecosystem string")
    counts = scores.groupBy("ecosystem").agg(F.count(F.lit(1)).alias("scored"))
    return req.join(counts, "ecosystem", "left").select(
        "ecosystem",
        F.coalesce("scored", F.lit(0)).cast("long").alias("scored"),
        F.when(F.coalesce("scored", F.lit(0)) < n, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("violations"),
    )


STATE_EXCLUSIONS = {
    "excluded_unmappable": "unmappable",
    "excluded_archived": "archived_deprecated",
    "excluded_too_new": "too_new",
    "excluded_stub_types": "stub_types",
}


def known_state_check(listed: DataFrame, scores: DataFrame, packages: DataFrame) -> DataFrame:
    """Compare hand-listed packages with one week's flags and exclusions.

    ``listed`` holds (ecosystem, package_name, expected_state,
    expected_flagged).  An unscored package counts as not flagged; one that
    ``packages`` lacks never agrees with its state.  States outside the known
    ones agree with anything, and so does a NULL ``expected_flagged``.
    Repeated rows of any input count once.
    """
    listed = listed.select(*KEY, "expected_state", "expected_flagged").dropDuplicates(KEY)
    flags = scores.join(listed, KEY, "left_semi").groupBy(*KEY).agg(F.max("flagged").alias("flagged"))
    states = packages.join(listed, KEY, "left_semi").groupBy(*KEY).agg(
        F.max("exclusion_reason").alias("exclusion_reason"), F.lit(True).alias("present")
    )
    state, reason = F.col("expected_state"), F.col("exclusion_reason")
    agrees = F.when(F.col("present").isNull(), F.lit(False)).when(
        state.isin("flagged", "eligible_not_flagged"), reason.isNull()
    )
    for name, needed in STATE_EXCLUSIONS.items():
        agrees = agrees.when(state == name, reason.eqNullSafe(needed))
    actual = F.coalesce("flagged", F.lit(False))
    return listed.join(flags, KEY, "left").join(states, KEY, "left").select(
        *KEY, "expected_state", "expected_flagged", actual.alias("actual_flagged"), "exclusion_reason",
        F.coalesce(F.col("expected_flagged") == actual, F.lit(True)).alias("flag_agrees"),
        agrees.otherwise(F.lit(True)).alias("state_agrees"),
    )


def fail_on_disagreement(compared: DataFrame, named: int = 20) -> None:
    """Raises if any row of ``known_state_check`` disagrees, with the number of such packages and the first few names."""
    wrong = compared.where(~(F.col("flag_agrees") & F.col("state_agrees")))
    total = wrong.count()
    if total:
        first = wrong.orderBy(*KEY).limit(named).collect()
        raise ValueError(f"{total} packages aren't in their expected state: " + ", ".join(f"{r.ecosystem} {r.package_name}" for r in first))


def publish_gate(check_results: list[DataFrame], marts: dict[str, DataFrame], blocking: DataFrame | None,
                 mode: str = "live") -> DataFrame:
    """One row per failure; no rows means the week may be published.

    Check rows fail when violations > 0 or NULL; an empty mart fails as
    ``empty:<table>``; in live mode each blocking source fails as
    ``blocking:<source>``.
    """
    fails = None
    for r in check_results:
        f = r.where(F.col("violations").isNull() | (F.col("violations") > 0)).select(
            F.concat_ws(":", "table_name", "check_name").alias("failure"), F.col("violations").cast("long")
        )
        fails = f if fails is None else fails.unionByName(f)
    for name, df in marts.items():
        e = df.limit(1).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0).select(
            F.lit(f"empty:{name}").alias("failure"), F.lit(1).cast("long").alias("violations")
        )
        fails = e if fails is None else fails.unionByName(e)
    if mode == "live" and blocking is not None:
        b = blocking.select(F.concat(F.lit("blocking:"), "source_name").alias("failure"),
                            F.lit(1).cast("long").alias("violations"))
        fails = b if fails is None else fails.unionByName(b)
    return fails


def column_checks(marts: dict[str, DataFrame]) -> DataFrame:
    """The declared column checks of the marts: not-null keys, unique keys, accepted values, signs."""
    pk = marts["packages_current"]
    sc = marts["package_scores"]
    ev = marts["package_evidence"]
    sh = marts["source_health"]
    parts = [
        check_not_null(pk, "packages_current", [*KEY, "slug", "snapshot_week", "is_eligible", "mapping_bucket"]),
        check_unique(pk, "packages_current", KEY),
        check_unique(pk, "packages_current", ["slug"]),
        check_accepted_values(pk, "packages_current", "mapping_bucket", ["low", "medium", "high"]),
        check_accepted_values(pk, "packages_current", "exclusion_reason",
                              ["stub_types", "too_new", "archived_deprecated", "unmappable"]),
        check_sign(pk, "packages_current", "mapping_points"),
        check_sign(pk, "packages_current", "stars"),
        check_not_null(sc, "package_scores", [*KEY, "severity_tier", "confidence", "flagged", "risk_score"]),
        check_unique(sc, "package_scores", KEY),
        check_accepted_values(sc, "package_scores", "severity_tier", list(TIER_ORDER)),
        check_accepted_values(sc, "package_scores", "confidence", ["low", "medium", "high"]),
        check_sign(sc, "package_scores", "importance_rank_within_ecosystem", strict=True),
        check_sign(sc, "package_scores", "signals_above_threshold"),
        check_not_null(ev, "package_evidence", [*KEY, "signal_name", "evidence"]),
        check_unique(ev, "package_evidence", [*KEY, "signal_name"]),
        check_not_null(sh, "source_health", ["source_name", "status", "stale", "failure_count"]),
        check_unique(sh, "source_health", ["source_name"]),
        check_accepted_values(sh, "source_health", "status", ["ok", "degraded", "failed"]),
        check_sign(sh, "source_health", "failure_count"),
        check_sign(sh, "source_health", "row_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
