"""Mixing sources to target weights with a low-discrepancy schedule.

Every source is a shuffled stream of words cut into blocks of equal length.  The mix is a row of slots; the van der
Corput sequence spreads each source's slots evenly over it, in any part of it, because slot i's point falls into a
source's share of the cumulative weights.  The points are ranked first, so a share of b blocks gets exactly b slots.  The
r-th slot of a source takes its r-th block, starting over when a source ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraglens.llm.common import running_total, small_side, store, table

#: Relative weights given to the sources in order of their names.
WEIGHTS = (3, 1, 2)
#: Words in the mix, as a share of all words there are.
SHARE = 1.5
#: Times that a source may be gone through at most.
PASSES = 2
BLOCK = 1024
_CELLS = 4096


def targets(sizes: DataFrame) -> DataFrame:
    """One row per source: source, source_size and target, the words that the mix should take from it.

    Targets follow the weights, but stop at PASSES times the source's size; what that leaves goes to the others by
    weight.  With the sources in order of size by weight, the first one that doesn't reach its stop sets the level
    for itself and all after it.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_fill = Window.orderBy("fill", "n")
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("n") - 1) % len(WEIGHTS) + 1))
        .withColumn("stop", F.col("source_size") * PASSES)
        .withColumn("fill", F.col("stop") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * SHARE
                    - F.coalesce(F.sum("stop").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.first(F.when(F.col("level") < F.col("fill"), F.col("level")), ignorenulls=True)
                    .over(by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("source", "source_size",
                F.when(F.col("fill") <= F.coalesce("level", "fill"), F.col("stop")).otherwise(F.col("level") * F.col("weight"))
                .cast("double").alias("target"))
    )


def schedule(sources: DataFrame) -> DataFrame:
    """source, rank and slot: where in the mix the source's block of that rank stands.

    ``sources`` needs source and blocks, the number of blocks to place.
    """
    earlier = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    shares = sources.where("blocks > 0").withColumn("low", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)))
    slots = shares.agg(F.sum("blocks")).first()[0] or 0
    bits = max(1, (slots - 1).bit_length()) if slots else 1
    cell = lambda c: F.floor(c * _CELLS / F.lit(max(1, slots)))
    # the points in ascending order, each with the slot that it belongs to: the bits of one are the other's, reversed
    points = sources.sparkSession.range(1 << bits).select(
        "id", F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long").alias("slot")).where(F.col("slot") < slots)
    points = running_total(points, [], ["id"], F.lit(1), "point", bucket=F.floor(F.col("id") * 1024 / F.lit(1 << bits)))
    shares = shares.withColumn("high", F.col("low") + F.col("blocks")).withColumn(
        "cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    placed = points.withColumn("cell", cell(F.col("point"))).join(shares, "cell").where("point >= low and point < high")
    even = F.floor(F.col("slot") * 1024 / F.lit(max(1, slots)))
    return running_total(placed.select("source", "slot"), ["source"], ["slot"], F.lit(1), "rank", bucket=even)


def mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix, and the sizes and targets it follows.

    The mix has one row per piece of a document in it: slot, source, doc_id, pass (from 0), first_word and n_words.
    Sorted by slot and source it is the training order.  The other table has doc_id, source, size, source_size and
    target for every document.  Words are runs of anything but ASCII white space.  Texts without words, NULL ones
    included, take no part; a NULL source is a source; of rows with the same doc_id the one with the least source and
    size counts.
    """
    spark, kept = docs.sparkSession, store(docs.sparkSession)
    sizes = docs.select(
        F.col("doc_id").cast("long"), "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    )
    sizes = kept.materialize(
        sizes.groupBy("doc_id").agg(F.min(F.struct("source", "size")).alias("d")).select("doc_id", "d.*"), "sizes")
    goal = kept.materialize(targets(sizes), "targets")
    named = goal.withColumnRenamed("source", "_source")
    sized = kept.materialize(
        sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "sized")
    whole = goal.select("source", F.ceil(F.floor("target") / BLOCK).alias("blocks"))
    slots = schedule(whole).select(F.col("source").alias("_source"), "rank", "slot")

    start = running_total(sized.where("size > 0"), ["source"], ["doc_id"], F.col("size"), "start")
    pieces = (
        start.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1))))
        .withColumn("low", F.col("start") + F.col("pass") * F.col("source_size"))
        .withColumn("high", F.least(F.col("low") + F.col("size"), F.floor("target")))
        .where("low < high")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("low") / BLOCK), F.floor((F.col("high") - 1) / BLOCK))))
        .withColumn("from", F.greatest("low", F.col("block") * BLOCK))
        .withColumn("to", F.least("high", (F.col("block") + 1) * BLOCK))
    )
    mixed = pieces.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("rank")))
    return mixed.select(
        "slot", "source", "doc_id", "pass",
        (F.col("from") - F.col("low")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words"),
    ), sized


def repeat(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them: once for each pass that takes at least half of one's words."""
    pieces, sized = mix(docs)
    times = (
        pieces.groupBy("doc_id", "pass").agg(F.sum("n_words").alias("n_words")).join(sized.select("doc_id", "size"), "doc_id")
        .where(2 * F.col("n_words") >= F.col("size")).groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").cast("int").alias("_times"))
    )
    times = small_side(store(docs.sparkSession).materialize(times, "times"))
    rows = docs.join(times, F.col("doc_id") == F.col("_id")).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return rows.select(*docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix's slots take of every document, the first such slot, and its source's size and target."""
    pieces, sized = mix(table(spark, tables_dir, "documents"))
    taken = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    return sized.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot")
