"""Distributed row numbers and running counts over a global sort order.

A window with no partition key, or with a very coarse one such as the
ecosystem, sends every row of a group to one task.  These helpers number
rows without that: the frame is range-partitioned and sorted once
(``orderBy``), each partition numbers its own rows, and a table of
per-partition totals (one row per partition, so its size is bounded by the
partition count) gives each partition its starting offset.

Per-group numbering subtracts the group's start: for a few cohorts, one task
sums the table of per-group totals; with one group per repository, it is the
running count of the group's first row.  Each helper stores its sorted input
and reads only that, so the steps behind the input run once and chaining
helpers keeps plans linear in size.  A NULL group key forms its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraglens.plans.storage import RunStore


def _sorted(df: DataFrame, order: list[Column], weight: Column) -> DataFrame:
    """``df`` sorted by ``order`` and stored, with its ``weight`` as ``_w`` and its partition's id as ``_pid``."""
    # Stored, because the partition ids must be the same for the rows and for the totals: planned twice, each sort
    # would sample its own bounds.
    return RunStore(df.sparkSession).materialize(
        df.withColumn("_w", weight).orderBy(*order).withColumn("_pid", F.spark_partition_id()), "sorted"
    )


def _running_sum(parts: DataFrame, order: list[Column]) -> DataFrame:
    """Adds ``_run`` to the rows of ``_sorted``: the sum of ``_w`` over all rows before this one in ``order`` (a total order)."""
    local = parts.withColumn(
        "_local",
        F.coalesce(
            F.sum("_w").over(Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    totals = parts.groupBy("_pid").agg(F.sum("_w").alias("_total"))
    # the offset table has one row per partition, so a single task sums it
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")  # one row per sort partition
        .withColumn("_run", F.col("_local") + F.col("_off"))
        .drop("_local", "_off", "_pid")
    )


def _group_starts(run: DataFrame, by: list[str], many_groups: bool = False) -> DataFrame:
    """One row per group of ``_running_sum``'s rows: ``_n`` (total weight) and ``_start`` (total weight of all earlier groups).

    The totals are combined map-side down to one row per group.  For cohorts
    (such as ecosystems) one task sums that short table in key order; with
    ``many_groups`` (such as one group per repository) a group starts at the
    least running sum of its rows, so no task sees all groups.
    """
    if many_groups:
        return run.groupBy(*by).agg(F.sum("_w").alias("_n"), F.min("_run").alias("_start"))
    totals = run.groupBy(*by).agg(F.sum("_w").alias("_n"))
    earlier = Window.orderBy(*[F.col(b).asc() for b in by]).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))


def _join_groups(rows: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """Attaches each row's group columns, matching NULL keys to the NULL group."""
    g = groups.select(*[F.col(b).alias(f"_g_{b}") for b in by], *[c for c in groups.columns if c not in by])
    cond = None
    for b in by:
        c = F.col(b).eqNullSafe(F.col(f"_g_{b}"))
        cond = c if cond is None else cond & c
    return rows.join(g, cond).drop(*[f"_g_{b}" for b in by])


def row_number_within(df: DataFrame, by: list[str], order: list[Column], out: str) -> DataFrame:
    """Row numbers 1..n within each ``by`` group, in ``order`` (a total order within the group)."""
    full = [*[F.col(b).asc() for b in by], *order]
    run = _running_sum(_sorted(df, full, F.lit(1)), full)
    starts = _group_starts(run, by).drop("_n")
    return _join_groups(run, starts, by).withColumn(out, (F.col("_run") - F.col("_start") + 1).cast("int")).drop(
        "_run", "_start", "_w"
    )


def global_row_number(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Row numbers 1..N in ``order`` (a total order), computed without a single-task window."""
    run = _running_sum(_sorted(df, order, F.lit(1)), order)
    return run.withColumn(out, (F.col("_run") + 1).cast("int")).drop("_run", "_w")


def count_below_within(df: DataFrame, by: list[str], value: str, weight: str, many_groups: bool = False) -> DataFrame:
    """For rows unique per (``by``, ``value``): adds ``_below``, the total ``weight`` of smaller values in the
    group, and ``_n``, the group's total weight.  ``many_groups`` as in ``_group_starts``."""
    order = [*[F.col(b).asc() for b in by], F.col(value).asc()]
    run = _running_sum(_sorted(df, order, F.col(weight)), order)
    starts = _group_starts(run, by, many_groups)
    return _join_groups(run, starts, by).withColumn("_below", F.col("_run") - F.col("_start")).drop("_run", "_start", "_w")
