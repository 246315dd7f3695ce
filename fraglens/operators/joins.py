"""Joins whose keys are unevenly filled: packages without a repository, and values that very many packages share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraglens.plans.storage import RunStore

#: Rows from which on a shared value is sent to every task instead of meeting all its rows in one.
HOT_ROWS = 100_000


def join_repositories(packages: DataFrame, *tables: DataFrame) -> DataFrame:
    """``packages`` with the columns that each table holds for its ``repository_url``.

    Packages without a repository match nothing.  They are spread by their own name, which no URL equals, instead of
    all sharing the NULL key.
    """
    df = packages.withColumn("_at", F.coalesce("repository_url", F.concat_ws("/", "ecosystem", "package_name")))
    for table in tables:
        df = df.join(table.withColumnRenamed("repository_url", "_at"), "_at", "left")
    return df.drop("_at")


def join_shared_values(df: DataFrame, lookup: DataFrame, by: str, value: str, out: str, ties: str,
                       spread: Column, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``df`` with ``out`` from ``lookup``, which has one row per (``by``, ``value``); NULL where there is none.

    ``ties`` is the lookup's column with the number of rows that share the value.  Only values with ``hot_rows`` rows or
    more are broadcast, so there is at most one for every ``hot_rows`` rows.  Rows that they or a NULL value settle are
    spread by ``spread`` in the second join.
    """
    hot = lookup.where(F.col(ties) >= hot_rows).select(by, value, F.col(out).alias("_hot"))
    rest = lookup.where(F.col(ties) < hot_rows).select(by, value, out, F.lit(0).alias("_spread"))
    settled = F.col("_hot").isNotNull() | F.col(value).isNull()
    return (
        df.join(F.broadcast(hot), [by, value], "left")
        .withColumn("_spread", F.when(settled, 1 + F.pmod(F.hash(spread), F.lit(100_000))).otherwise(F.lit(0)))
        .join(rest, [by, value, "_spread"], "left")
        .withColumn(out, F.coalesce("_hot", out))
        .drop("_hot", "_spread")
    )


def repeated_meetings(items: DataFrame, partners: DataFrame, item: list[str], partner: list[str], value: list[str]) -> DataFrame:
    """Per item, how often it meets a partner again: once for each value they share beyond their first.

    ``items`` and ``partners`` hold each (``item``, ``value``) and (``partner``, ``value``) once; the columns may overlap.  An item's distinct partners are
    the partners of all its values less these repeats, so no item is ever paired with every partner of a popular value.
    Items without repeats are left out.

    Values are numbered, popular ones first.  A value is a repeat if both sides also hold the same earlier one.  Both sides
    are compared by value and the values before it, which are the same few for most holders of a popular value.
    """
    kept = RunStore(items.sparkSession)

    def several(df: DataFrame, key: list[str]) -> DataFrame:
        held = df.groupBy(*key).agg(F.collect_list(F.struct(*[v for v in value if v not in key])).alias("values"))
        return held.where(F.size("values") > 1).select(*key, F.inline("values"))

    partners = kept.materialize(several(partners, partner), "partners")
    popular = partners.groupBy(*value).agg(F.count(F.lit(1)).alias("n"))
    items = kept.materialize(several(items.join(popular, value, "left_semi"), item), "items")
    popular = items.groupBy(*value).agg(F.count(F.lit(1)).alias("m")).join(popular, value)
    numbers = popular.orderBy(F.desc(F.col("m") * F.col("n")), *value).select(*value, F.monotonically_increasing_id().alias("at"))
    numbers = kept.materialize(numbers, "numbers")

    def later(df: DataFrame, key: list[str]) -> DataFrame:
        held = df.join(numbers, value).groupBy(*key).agg(F.sort_array(F.collect_list("at")).alias("all"))
        return held.select(*key, "all", F.posexplode("all").alias("i", "at")).where("i > 0").select(
            *key, "at", F.slice("all", 1, F.col("i")).alias("before"))

    items = kept.materialize(later(items, item), "later")
    met = later(partners, partner).groupBy("at", F.col("before").alias("theirs")).agg(F.count(F.lit(1)).alias("n"))
    repeats = (
        items.select("at", "before").distinct().join(met, "at").where(F.arrays_overlap("before", "theirs"))
        .groupBy("at", "before").agg(F.sum("n").alias("n"))
    )
    return items.join(repeats, ["at", "before"]).groupBy(*item).agg(F.sum("n").alias("repeats"))
