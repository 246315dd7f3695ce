"""Choosing the tracked packages: dependency reach, stored lists and the overlap gate."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions import normalize_package_name, ts_lit
from fraglens.plans.storage import RunStore
from fraglens.sources.payloads import with_status

ECOSYSTEM_SYSTEMS = {"npm": "NPM", "pypi": "PYPI"}


def newest_snapshot_days(edges: DataFrame, weeks: list[dt.date]) -> dict[dt.date, dt.date | None]:
    """The day of the newest snapshot before each of ``weeks``, None without one, from one pass over the edges' dates."""
    at = F.col("snapshot_at")
    return dict(zip(weeks, edges.select(*[F.to_date(F.max(F.when(at < ts_lit(week), at))) for week in weeks]).first()))


def latest_edge_snapshot(edges: DataFrame, days: set[dt.date] | None = None) -> DataFrame:
    """Edges dated on the UTC day of the newest snapshot, or on any of ``days`` if the newest ones of several weeks are known.

    The start of that day is a scalar subquery that Spark evaluates once.  The
    filter compares the raw column with it, so the Parquet scan can skip the
    row groups of older snapshots.
    """
    if days is not None:
        at = F.col("snapshot_at")
        return edges.where(reduce(
            lambda one, two: one | two, [(at >= ts_lit(day)) & (at < ts_lit(day + dt.timedelta(days=1))) for day in sorted(days)], F.lit(False)))
    newest_day = edges.select(F.date_trunc("day", F.max("snapshot_at"))).scalar()
    return edges.where(F.col("snapshot_at") >= newest_day)


def top_dependents(edges: DataFrame, by: list[str], n: int) -> DataFrame:
    """The ``n`` names of each ``by`` group with the most distinct direct dependents, ties to the smaller name.

    Distinct dependents are expensive to count, edges are cheap, and a name never has more dependents than edges.  So the
    names with the most edges are counted exactly first, 2 n of them, since repeated edges may have lifted some.  The n-th
    greatest of these counts is a bar: of all other names, only those with at least as many edges are counted too.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    key, kept = [*by, "name"], RunStore(edges.sparkSession)
    direct = edges.where((F.col("minimum_depth") == 1) & F.col("name").isNotNull())
    bounds = kept.materialize(direct.groupBy(*key).agg(F.count(F.lit(1)).alias("edges")), "bounds")

    def counted(names: DataFrame) -> DataFrame:
        return direct.join(names.select(*key), key, "left_semi").groupBy(*key).agg(
            F.count_distinct("dependent_name").alias("dependent_count"))

    likely = bounds.withColumn("at", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("edges"), "name")))
    first = kept.materialize(counted(likely.where(F.col("at") <= 2 * n)), "first")
    order = Window.partitionBy(*by).orderBy(F.desc("dependent_count"), "name")
    bar = first.withColumn("at", F.row_number().over(order)).where(F.col("at") <= n).groupBy(*by).agg(
        F.min("dependent_count").alias("bar"))
    others = bounds.join(first, key, "left_anti").join(bar, by).where(F.col("edges") >= F.col("bar"))
    every = first.unionByName(counted(kept.materialize(others.select(*key), "others")))
    return every.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n).select(
        *by, F.col("position").cast("int").alias("position"), "name", "dependent_count")


def with_ecosystem(edges: DataFrame) -> DataFrame:
    """The edges of the known systems, with their ecosystem."""
    systems = F.create_map(*[F.lit(x) for e, s in ECOSYSTEM_SYSTEMS.items() for x in (s, e)])
    return edges.where(F.col("system").isin(*ECOSYSTEM_SYSTEMS.values())).withColumn("ecosystem", F.element_at(systems, F.col("system")))


def fresh_lists(edges: DataFrame, n: int = 100) -> DataFrame:
    """The newest snapshot's ranking of every ecosystem, from one pass over the edges."""
    return top_dependents(with_ecosystem(latest_edge_snapshot(edges)), ["ecosystem"], n)


def fresh_lists_of_days(edges: DataFrame, days: set[dt.date], n: int = 100) -> DataFrame:
    """The ``fresh_lists`` of several snapshots, each with its ``day``, from one pass over the edges."""
    dated = with_ecosystem(latest_edge_snapshot(edges, days)).withColumn("day", F.to_date("snapshot_at"))
    return top_dependents(dated, ["day", "ecosystem"], n)


def universe_refresh(fresh: DataFrame, latest: DataFrame, ecosystem: str, n: int = 100, threshold: float = 0.95) -> DataFrame:
    """This week's tracked list for one ecosystem: its part of ``fresh_lists`` or, if that overlaps too little, the previous list."""
    fresh = fresh.where(F.col("ecosystem") == ecosystem)
    previous = universe_list_read(latest, ecosystem, n)
    return gate_universe(previous, fresh, universe_overlap(previous, fresh, ecosystem, threshold))


def top_direct_dependents(edges: DataFrame, system: str, n: int = 100) -> DataFrame:
    """Packages of one system ranked by distinct direct dependents in the newest snapshot."""
    top = top_dependents(latest_edge_snapshot(edges).where(F.col("system") == system), ["system"], n)
    return top.select("position", "name", "dependent_count")


def universe_list_read(latest: DataFrame, ecosystem: str, limit: int = 100) -> DataFrame:
    """The stored package list of one ecosystem: first ``limit`` entries, malformed ones dropped.

    An entry is a bare name or ``{name, dependent_count}``; a count that is
    not an integer becomes NULL.  Objects without a name and entries of any
    other type are dropped after the cut.
    """
    if limit <= 0:
        raise ValueError("limit must be positive")
    doc = with_status(latest).where(
        (F.col("source_name") == "universe_list") & (F.col("target") == ecosystem) & (F.col("status") == "parsed")
    )
    entries = doc.select(
        F.posexplode(F.from_json("payload", "packages array<variant>")["packages"]).alias("pos", "value")
    ).where(F.col("pos") < limit)
    kind = F.schema_of_variant("value")
    entries = entries.select("pos", kind.alias("kind"), F.col("value").cast("string").alias("entry"))
    is_obj = F.col("kind").startswith("OBJECT")
    obj = F.from_json("entry", "name string, dependent_count long")
    parsed = entries.select(
        "pos",
        F.when(is_obj, obj["name"]).when(F.col("kind") == "STRING", F.col("entry")).alias("name"),
        F.when(is_obj, obj["dependent_count"]).alias("dependent_count"),
    ).where(F.col("name").isNotNull())
    return parsed.select(
        F.lit(ecosystem).alias("ecosystem"),
        F.row_number().over(Window.orderBy("pos")).cast("int").alias("position"),
        "name",
        "dependent_count",
    )


def download_rank_universe(latest: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` PyPI names from the published download ranking, in rank order."""
    if n <= 0:
        raise ValueError("n must be positive")
    doc = with_status(latest).where(
        (F.col("source_name") == "download_ranking") & (F.col("target") == "pypi") & (F.col("status") == "parsed")
    )
    rows = doc.select(
        F.posexplode(F.from_json("payload", "rows array<struct<project: string>>")["rows"]).alias("pos", "r")
    ).where(F.col("pos") < n)
    return rows.select(
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("r.project").alias("name"),
        F.lit(None).cast("long").alias("dependent_count"),
    )


def universe_overlap(previous: DataFrame, fresh: DataFrame, ecosystem: str, threshold: float = 0.95) -> DataFrame:
    """Share of the distinct previous names that the fresh list keeps (containment).

    One row; 1.0 and accepted when there is no previous list.
    """
    prev = previous.select("name").distinct()
    marked = prev.join(fresh.select("name").distinct().withColumn("kept", F.lit(True)), "name", "left")
    counts = marked.agg(
        F.count(F.lit(1)).alias("previous_count"), F.count_if(F.col("kept")).alias("kept_count")
    )
    overlap = F.when(F.col("previous_count") == 0, F.lit(1.0)).otherwise(
        F.col("kept_count") / F.col("previous_count")
    )
    return counts.select(
        F.lit(ecosystem).alias("ecosystem"),
        "previous_count",
        "kept_count",
        overlap.alias("overlap"),
        ((F.col("previous_count") == 0) | (overlap >= F.lit(threshold))).alias("accepted"),
    )


def gate_universe(previous: DataFrame, fresh: DataFrame, overlap: DataFrame) -> DataFrame:
    """The fresh list when the overlap gate accepts it, else the whole previous list.

    Both lists carry an ``ecosystem`` column.

    ``overlap`` holds one row per ecosystem, so the join attaches the verdict
    as a broadcast of a few rows.
    """
    verdict = overlap.select("ecosystem", "overlap", "accepted")
    fresh_rows = (
        fresh.select("ecosystem", "position", "name", "dependent_count")
        .join(verdict, "ecosystem")
        .where("accepted")
        .select("ecosystem", "position", "name", "dependent_count", F.lit("fresh").alias("source"), "overlap")
    )
    prev_rows = previous.select("ecosystem", "position", "name", "dependent_count").join(verdict, "ecosystem").where(~F.col("accepted")).select(
        "ecosystem", "position", "name", "dependent_count", F.lit("previous").alias("source"), "overlap"
    )
    return fresh_rows.unionByName(prev_rows)


def dependency_signals(universe: DataFrame, registry: DataFrame) -> DataFrame:
    """One reach row per tracked package, with the registry's repository URL as its source."""
    u = universe.select(
        "ecosystem",
        normalize_package_name("name", "ecosystem").alias("package_name"),
        "dependent_count",
        "position",
    )
    u = (
        u.groupBy("ecosystem", "package_name")
        .agg(F.min_by("dependent_count", "position").alias("dependent_count"))
    )
    reg = registry.select(
        "ecosystem",
        "package_name",
        F.when(F.trim("repository_url") != "", F.lower(F.trim("repository_url"))).alias("source_repo_url"),
    )
    return u.join(reg, ["ecosystem", "package_name"], "left").select(
        "ecosystem",
        "package_name",
        "dependent_count",
        "source_repo_url",
        F.lit(0).cast("long").alias("transitive_vuln_count"),
    )


def refresh_lists(previous: DataFrame, fresh: DataFrame, threshold: float = 0.95) -> DataFrame:
    """The list of each ecosystem after a refresh: the fresh one if it keeps enough of the previous names, else the previous one.

    Both inputs have ecosystem, position, name, dependent_count and refreshed_on.  Adds ``overlap``, the share of the
    distinct previous names that the fresh list holds; 1.0 without a previous list.
    """
    names = previous.select("ecosystem", "name").distinct()
    held = names.join(fresh.select("ecosystem", "name", F.lit(True).alias("held")).distinct(), ["ecosystem", "name"], "left")
    shares = F.broadcast(held.groupBy("ecosystem").agg((F.count("held") / F.count(F.lit(1))).alias("overlap")))  # a row per ecosystem
    columns = ["ecosystem", "position", "name", "dependent_count", "overlap", "refreshed_on"]
    accepted = fresh.join(shares, "ecosystem", "left").withColumn("overlap", F.coalesce("overlap", F.lit(1.0)))
    return accepted.where(F.col("overlap") >= threshold).select(*columns).unionByName(
        previous.drop("overlap").join(shares, "ecosystem").where(F.col("overlap") < threshold).select(*columns))
