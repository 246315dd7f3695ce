"""Helpers the training-data operators share: stored intermediate tables, bounded samples, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraglens.plans.storage import RunStore

#: Most rows of (id) or (id, small value) that are sent to every executor; beyond it the same join shuffles.
BROADCAST_ROWS = 1_000_000

#: Rows that Spark and a Python worker exchange at a time while a table is stored.
BATCH_ROWS = 1_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class TextStore(RunStore):
    """Stores tables as its base does, but hands texts to Python workers in small batches, since both sides hold a whole one."""

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        key = "spark.sql.execution.arrow.maxRecordsPerBatch"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, str(BATCH_ROWS))
        try:
            return super().materialize(df, name)
        finally:
            self.spark.conf.set(key, before)


def store(spark: SparkSession) -> TextStore:
    """A run folder under the shared checkpoint folder for tables that are read more than once."""
    return TextStore(spark)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a narrow stored table for broadcast if a count shows that it fits, else leaves the join to shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs``, which may have any columns besides doc_id, whose doc_id isn't in the only column of ``ids``."""
    ids = small_side(store(docs.sparkSession).materialize(ids.toDF("_rejected").distinct(), "rejected"))
    return docs.join(ids, F.col("doc_id") == F.col("_rejected"), "left_anti")


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash of ``key``: the same ones on every run, all if there are fewer."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * rows / total))


def running_total(df: DataFrame, keys: list[str], order: list[str], value: Column, out: str,
                  buckets: int = 1024, bucket: Column | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the same ``keys`` that come earlier.

    The order is by ``bucket`` (a hash of ``order`` unless given) and then by ``order``, which must name each row
    within its keys.  Each bucket is summed on its own and then shifted by the total of the buckets before it, so a key that
    holds a third of all rows is spread over ``buckets`` groups.
    """
    rows = df.withColumn("_v", value.cast("long")).withColumn(
        "_b", F.pmod(F.xxhash64(*order), F.lit(buckets)) if bucket is None else bucket)
    inside = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    shift = (
        rows.groupBy(*keys, "_b").agg(F.sum("_v").alias("_t"))
        .withColumn("_shift", F.coalesce(F.sum("_t").over(before), F.lit(0)))
        .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_b").alias("_kb"), "_shift")
    )
    same = F.col("_b") == F.col("_kb")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return (
        rows.withColumn("_in", F.coalesce(F.sum("_v").over(inside), F.lit(0)))
        .join(shift, same)
        .withColumn(out, F.col("_in") + F.col("_shift"))
        .drop("_v", "_b", "_in", "_kb", "_shift", *[f"_k{i}" for i in range(len(keys))])
    )
