"""What rests on what: advisories, commit authors, weak mappings and failed sources, by the packages behind them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions import normalize_ecosystem, normalize_package_name, ordinal
from fraglens.operators.activity import advisory_links, commit_identities, commit_window
from fraglens.operators.joins import join_shared_values, repeated_meetings
from fraglens.operators.universe import ECOSYSTEM_SYSTEMS, latest_edge_snapshot, with_ecosystem
from fraglens.plans.storage import RunStore

KEY = ["ecosystem", "package_name"]
PACKAGE_SOURCES = ("npm_registry", "pypi_registry", "deps_dev", "osv")
SEVERITIES = ("LOW", "MODERATE", "HIGH", "CRITICAL")


def advisory_reach(links: DataFrame, advisories: DataFrame, edges: DataFrame) -> DataFrame:
    """Per advisory: packages it affects and distinct packages that depend on those directly.

    Dependents are counted once per package.  An advisory's count is the sum over its packages, less the dependents that
    use more than one of them.
    """
    affected = links.select(
        "advisory_id",
        normalize_ecosystem("ecosystem").alias("ecosystem"),
        normalize_package_name("package_name", "ecosystem").alias("package_name"),
    ).distinct()
    direct = (
        with_ecosystem(latest_edge_snapshot(edges))
        .where((F.col("minimum_depth") == 1) & F.col("name").isNotNull())
        .select("ecosystem", normalize_package_name("name", "ecosystem").alias("package_name"), "dependent_name")
        .join(affected, KEY, "left_semi")
        .distinct()
    )
    direct = RunStore(edges.sparkSession).materialize(direct, "direct")
    per_package = direct.groupBy(*KEY).agg(F.count(F.lit(1)).alias("dependents"))
    repeats = repeated_meetings(affected, direct, ["advisory_id"], ["ecosystem", "dependent_name"], KEY)
    counted = (
        affected.join(per_package, KEY, "left")
        .groupBy("advisory_id").agg(F.count(F.lit(1)).alias("affected_packages"), F.sum("dependents").alias("dependents"))
        .join(repeats, "advisory_id", "left")
        .withColumn("dependents", F.col("dependents") - F.coalesce("repeats", F.lit(0)))
    )
    level = F.upper("severity")
    level = F.when(level == "MEDIUM", F.lit("MODERATE")).otherwise(level)
    details = advisories.select("advisory_id", F.when(level.isin(*SEVERITIES), level).alias("severity"), "published_at")
    return counted.join(details, "advisory_id", "left").select(
        "advisory_id", "severity", "published_at", "affected_packages",
        F.coalesce("dependents", F.lit(0)).cast("long").alias("direct_dependents"),
    )


def maintenance_depth(commits: DataFrame, registry: DataFrame, snapshot_week: dt.date, days: int = 365) -> DataFrame:
    """Per repository: the fewest authors who together made half of the last year's commits, and its packages.

    Authors with equally many commits are counted together first.  A
    repository with n commits has at most about sqrt(2n) different counts, so
    the running sum stays small even where one repository holds most authors.
    """
    per_author = (
        commit_identities(commits.where(commit_window(snapshot_week, days)))
        .where(F.col("author_key").isNotNull())
        .groupBy("repo_url", "author_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    levels = per_author.groupBy("repo_url", "n").agg(F.count(F.lit(1)).alias("authors"))
    repo = Window.partitionBy("repo_url")
    upto = repo.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    made = F.col("n") * F.col("authors")
    running = levels.select(
        "repo_url", "n", "authors",
        F.sum(made).over(repo).alias("total"),
        (F.sum(made).over(upto) - made).alias("made_before"),
        (F.sum("authors").over(upto) - F.col("authors")).alias("authors_before"),
    )
    missing = F.col("total") - 2 * F.col("made_before")
    needed = F.when(missing > 0, F.col("authors_before") + F.ceil(missing / (2 * F.col("n"))))
    depth = running.groupBy("repo_url").agg(
        F.max("total").alias("attributed_commits"),
        F.sum("authors").alias("authors"),
        F.min(F.when(missing <= 2 * F.col("n") * F.col("authors"), needed)).alias("authors_for_half"),
    )
    packages = (
        registry.where(F.col("repository_url").isNotNull())
        .groupBy(F.col("repository_url").alias("repo_url"))
        .agg(F.count(F.lit(1)).alias("packages"))
    )
    return depth.join(packages, "repo_url", "left").select(
        "repo_url", "attributed_commits", "authors", "authors_for_half",
        F.coalesce("packages", F.lit(0)).cast("long").alias("packages"),
    )


def with_unmappable(eligibility: DataFrame) -> DataFrame:
    """``eligibility`` as it would be if no package were excluded for its repository mapping."""
    unmappable = F.coalesce(F.col("exclusion_reason") == "unmappable", F.lit(False))
    return eligibility.withColumn("is_eligible", F.col("is_eligible") | unmappable)


def unmapped_importance(packages: DataFrame, importance: DataFrame, inputs: DataFrame,
                        min_percentile: float) -> DataFrame:
    """Importance of the packages excluded for a weak mapping, ``importance`` being scored with them included."""
    percentile = F.col("importance_percentile_within_eligible")
    return (
        packages.where("exclusion_reason = 'unmappable'").select(*KEY, "mapping_points")
        .join(importance, KEY)
        .join(inputs.select(*KEY, "dependent_count", "downloads_90d"), KEY)
        .select(
            *KEY, "importance_score", percentile.alias("importance_percentile"),
            (percentile >= min_percentile).alias("clears_importance_gate"),
            "dependent_count", "downloads_90d", "mapping_points",
        )
    )


def _covers(source: Column, ecosystem: Column) -> Column:
    return (
        F.when(source == "npm_registry", ecosystem == "npm")
        .when(source == "pypi_registry", ecosystem == "pypi")
        .otherwise(F.lit(True))
    )


def source_gap_impact(outcomes: DataFrame, registry: DataFrame, importance: DataFrame, source_health: DataFrame,
                      sources: tuple[str, ...], critical: tuple[str, ...]) -> DataFrame:
    """Per source: scored packages it should cover, those without one usable fetch, and their summed importance.

    Registry-like sources are fetched by package name, the others by
    repository URL.  One usable fetch covers a target, whatever came after.
    """
    source, eco = F.col("source_name"), F.col("ecosystem")
    by_name = source.isin(*PACKAGE_SOURCES)
    ecosystems = F.explode(F.array(*[F.lit(e) for e in ECOSYSTEM_SYSTEMS]))
    covered = (
        outcomes.where(F.col("usable") & source.isin(*sources))
        .select("source_name", "target", ecosystems.alias("ecosystem"))
        .where(_covers(source, eco))
        .select(
            "source_name", "ecosystem",
            F.when(by_name, normalize_package_name("target", "ecosystem")).otherwise(F.lower(F.trim("target"))).alias("key"),
            F.lit(True).alias("covered"),
        )
        .distinct()
    )
    expected = (
        importance.select(*KEY, "importance_score")
        .join(registry.select(*KEY, "repository_url"), KEY)
        .withColumn("source_name", F.explode(F.array(*[F.lit(s) for s in sources])))
        .where(_covers(source, eco))
        .withColumn("key", F.when(by_name, F.col("package_name")).otherwise(F.col("repository_url")))
    )
    missing = F.col("covered").isNull()
    gaps = expected.join(covered, ["source_name", "ecosystem", "key"], "left").groupBy("source_name").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(missing).alias("missing"),
        F.sum(F.when(missing, F.col("importance_score"))).alias("missing_importance"),
    )
    return source_health.where(source.isin(*sources)).select("source_name", "status").join(gaps, "source_name", "left").select(
        "source_name", "status", source.isin(*critical).alias("is_critical"),
        F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.coalesce("missing_importance", F.lit(0.0)).alias("missing_importance"),
    )


def dependent_exposure(edges: DataFrame, links: DataFrame, advisories: DataFrame, scores: DataFrame) -> DataFrame:
    """Per package that depends on others: the advisories and the flagged packages that reach it.

    ``scores`` holds one week.  An advisory counts as indirect if no direct dependency has it.  Advisories are counted once per
    package and added up over the dependencies, less those that reach a dependent through more than one of them.
    """
    key = ["ecosystem", "dependent_name"]
    affected = advisory_links(links)
    level = F.upper(F.trim("severity"))
    rank = ordinal(F.when(level == "MEDIUM", "MODERATE").otherwise(level), SEVERITIES)
    warned = affected.join(advisories.select("advisory_id", rank.alias("rank")), "advisory_id", "left").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("own"), F.max("rank").alias("rank"))
    flagged = scores.where("flagged").groupBy(*KEY).agg(F.max("risk_score").alias("risk"))
    facts = warned.join(flagged, KEY, "full").select(*KEY, F.struct("own", "rank", "risk").alias("facts"))
    used = (
        with_ecosystem(latest_edge_snapshot(edges)).where(F.col("name").isNotNull())
        .groupBy("ecosystem", normalize_package_name("name", "ecosystem").alias("package_name"), "dependent_name")
        .agg(F.max(F.col("minimum_depth") == 1).alias("direct"))
    )
    used = RunStore(edges.sparkSession).materialize(used, "used")
    sizes = used.groupBy(*KEY).agg(F.count(F.lit(1)).alias("users"))
    reached = join_shared_values(used, facts.join(sizes, KEY), "ecosystem", "package_name", "facts", "users", F.col("dependent_name"))
    reached = reached.where("facts is not null").select(*key, "package_name", "direct", "facts.*")
    reached = reached.groupBy(*key).agg(
        F.sum("own").alias("own"), F.sum(F.when(F.col("direct"), F.col("own"))).alias("own_direct"), F.max("rank").alias("rank"),
        F.count("risk").alias("flagged_dependencies"),
        F.min(F.when(F.col("risk").isNotNull(), F.struct((-F.col("risk")).alias("least"), "package_name"))).alias("riskiest"))
    for name, dependencies in (("again", used), ("again_direct", used.where("direct"))):
        repeats = repeated_meetings(dependencies, affected, key, ["ecosystem", "advisory_id"], KEY)
        reached = reached.join(repeats.withColumnRenamed("repeats", name), key, "left")
    less = lambda n, again: F.coalesce(n, F.lit(0)) - F.coalesce(again, F.lit(0))
    total = less("own", "again")
    worst = F.element_at(F.array(*[F.lit(s) for s in SEVERITIES]), F.col("rank") + 1)
    return reached.select(
        *key, total.alias("advisories"), (total - less("own_direct", "again_direct")).alias("indirect_advisories"),
        F.when(F.col("rank").isNotNull(), worst).alias("worst_severity"), "flagged_dependencies",
        F.col("riskiest.package_name").alias("riskiest_dependency"))
