"""Sharding by balanced label propagation.

Documents that are linked (here: have equal texts) should share a shard, yet all shards should hold as many bytes.
Large groups are placed first, whole where they fit; those that fit nowhere fill one shard after another.  The documents of all
other groups start in a shard by their hash.  In each round the members of a group want to move to the heaviest of the
group's shards that has room for them, and a shard admits them up to its quota.  Groups that are still split then, or that
overfill their shard, are taken out and laid whole into the room that is left, so full shards trade members too.
Documents without links fill what remains of each shard.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraglens.llm.common import running_total, store, table

SHARDS = 16
ROUNDS = 12
#: A group is large from this share of a shard on; smaller ones are never split.
LARGE = 0.01


def place_large(groups: list[tuple[int, int]], room: list[float]) -> dict[int, list[tuple[int, int]]]:
    """The parts (bytes, shard) of each group (link, bytes), taken from ``room``: as few as its shards allow."""
    parts = {}
    for link, left in sorted(groups, key=lambda g: (-g[1], g[0])):
        parts[link] = []
        while left > 0:
            fits = [s for s, r in enumerate(room) if r >= left]
            to = min(fits, key=room.__getitem__) if fits else max(range(len(room)), key=room.__getitem__)
            part = left if fits or room[to] < 1 else int(room[to])
            room[to] -= part
            left -= part
            parts[link].append((part, to))
    return parts


def fill(items: DataFrame, order: list[str], size: str, room: list[float]) -> DataFrame:
    """Adds ``shard``: items are laid end to end over the shards' room, and each goes where its middle lies."""
    total, ends = items.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0], [0.0]
    for r in room:
        ends.append(ends[-1] + max(0.0, r) * total / (sum(max(0.0, x) for x in room) or 1))
    middle = F.col("at") + F.col(size) / 2
    shard = F.size(F.filter(F.array(*map(F.lit, ends[1:-1])), lambda e: e <= middle)) if len(room) > 1 else F.lit(0)
    return running_total(items, [], order, F.col(size), "at").withColumn("shard", shard).drop("at")


def _loads(df: DataFrame) -> dict[int, int]:
    return {r.shard: r.bytes for r in df.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}


def propagate(bundles: DataFrame, capacity: list[float], rounds: int = ROUNDS) -> DataFrame:
    """Moves bundles between shards until no group can be drawn closer together.

    A bundle (link, origin, shard, bytes) holds the members of a group that began in the same shard.
    """
    kept = store(bundles.sparkSession)
    for i in range(rounds):
        load = _loads(bundles)
        room = F.array(*[F.lit(float(max(0, c - load.get(s, 0)))) for s, c in enumerate(capacity)])
        votes = bundles.groupBy("link", "shard").agg(F.sum("bytes").alias("votes"))
        shares = votes.groupBy("link").agg(F.collect_list(F.struct("votes", "shard")).alias("shares")).where(F.size("shares") > 1)
        # a shard can draw a bundle only if it is heavier in that group than the bundle's own, so no two trade places
        heavier = F.filter("shares", lambda x: (x > F.struct("votes", "shard")) & (F.element_at(room, x["shard"] + 1) >= F.col("bytes")))
        wants = (
            bundles.join(votes, ["link", "shard"]).join(shares, "link")
            .select("link", "origin", "bytes", F.array_max(heavier)["shard"].alias("to")).where("to is not null")
        )
        moves = (
            running_total(wants, ["to"], ["link", "origin"], F.col("bytes"), "before")
            .where(F.col("before") + F.col("bytes") <= F.element_at(room, F.col("to") + 1))
            .select("link", "origin", "to")
        )
        moves = kept.materialize(moves, f"moves-{i}")
        if moves.isEmpty():
            break
        bundles = kept.materialize(
            bundles.join(moves, ["link", "origin"], "left")
            .select("link", "origin", F.coalesce("to", "shard").alias("shard"), "bytes"), f"bundles-{i}")
    return bundles


def settle(bundles: DataFrame, capacity: list[float]) -> DataFrame:
    """One shard for each group (link, bytes, shard): its own if it is whole and fits there, else one with room."""
    kept = store(bundles.sparkSession)
    groups = kept.materialize(bundles.groupBy("link").agg(
        F.sum("bytes").alias("bytes"), F.min("shard").alias("shard"), F.max("shard").alias("other")), "groups")
    room = F.array(*[F.lit(float(c)) for c in capacity])
    stay = kept.materialize(
        running_total(groups.where("shard = other"), ["shard"], ["link"], F.col("bytes"), "before")
        .where(F.col("before") + F.col("bytes") <= F.element_at(room, F.col("shard") + 1)).select("link", "bytes", "shard"), "stay")
    load = _loads(stay)
    rest = kept.materialize(groups.join(stay, "link", "left_anti").select("link", "bytes"), "rest")
    return stay.unionByName(fill(rest, ["link"], "bytes", [c - load.get(s, 0) for s, c in enumerate(capacity)]))


def assign(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    ``size`` is the text's UTF-8 bytes plus 1, ``slot`` counts a shard's documents from 0.  The law is ``bytes``:
    shards are near equal in size, so ``grown_shard`` is NULL.  Documents with equal texts are linked; NULL texts are
    linked with nothing and have no checksum.  Repeated rows are documents of their own.
    """
    kept = store(docs.sparkSession)
    nodes = kept.materialize(docs.select(
        F.col("doc_id").cast("long"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text", F.crc32("text"))).alias("link"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("origin"),
    ), "nodes")
    total = nodes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # groups are told from single documents after bundling, so even one that holds most rows is a few rows here
    bundles = nodes.where("link is not null").groupBy("link", "origin").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    bundles = kept.materialize(
        bundles.withColumn("members", F.sum("n").over(Window.partitionBy("link"))).where("members > 1")
        .select("link", "origin", "bytes", F.col("origin").alias("shard")), "bundles")
    room = [total / shards] * shards
    large = bundles.groupBy("link").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > LARGE * total / shards)
    parts = place_large([(r.link, r.bytes) for r in large.collect()], room)  # shards / LARGE groups at most
    spans = F.broadcast(docs.sparkSession.createDataFrame(
        [(link, list(accumulate(n for n, _ in p))[:-1], [s for _, s in p]) for link, p in parts.items()],
        "link long, ends array<long>, parts array<int>"))
    small = kept.materialize(bundles.join(spans, "link", "left_anti"), "small")
    placed = settle(propagate(small, room), room).select("link", "shard")
    placed = kept.materialize(small.select("link", "origin").join(placed, "link"), "placed")
    nodes = kept.materialize(nodes.join(placed, ["link", "origin"], "left").join(spans, "link", "left").withColumn(
        "shard", F.coalesce("shard", F.when(F.size("parts") == 1, F.col("parts")[0]))), "linked")
    split = running_total(nodes.where("size(parts) > 1"), ["link"], ["doc_id"], F.col("size"), "at")
    middle = F.col("at") + F.col("size") / 2
    split = split.withColumn("shard", F.element_at("parts", F.size(F.filter("ends", lambda e: e <= middle)) + 1)).drop("at")
    grouped = kept.materialize(nodes.where("shard is not null").unionByName(split).drop("ends", "parts"), "grouped")

    load = _loads(grouped.withColumnRenamed("size", "bytes"))
    single = fill(nodes.where("shard is null and parts is null").drop("shard", "ends", "parts"), ["doc_id"], "size",
                  [total / shards - load.get(s, 0) for s in range(shards)])
    every = kept.materialize(grouped.unionByName(single), "sharded")
    return running_total(every, ["shard"], ["doc_id"], F.lit(1), "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return assign(table(spark, tables_dir, "documents"))
