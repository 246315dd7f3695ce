"""Repair of conversation structure: the cheapest edits that make speakers take turns.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.  Turns are
aligned with that grammar's string of each length that can still win (Wagner and Fischer's table).  The cheapest repair
found so far limits the lengths and the diagonals of each table (Ukkonen's band).  Repairs of equal cost are compared by
their audits, the letters of their edits in order.

Spark finds each turn's fault and carries the texts; a task holds one letter per turn of a conversation at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.llm.common import store

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns from which on all lengths are aligned at once, since a table of each would grow with their square.
LONG = 128
_SPACE = " \t\n\x0b\f\r"
_NEVER = 1 << 60


def _match(row: str, needed: str) -> tuple[int, str]:
    """Cost and letter of putting a turn where the grammar needs a role; rows are s, u, a or o, in upper case if truncated."""
    extra = TRUNCATED if row.isupper() else 0
    if row.lower() == needed:
        return extra, "K"
    return (_NEVER, "R") if needed == "s" else (extra + REROLE, "R")


def _aligned(rows: str, target: str, most: int) -> tuple[int, str] | None:
    """The cheapest edits from ``rows`` to ``target``, the least audit of equal ones; None if they cost over ``most``."""
    n, m = len(rows), len(target)
    uneven = lambda d: max(-DELETE * d, INSERT * d)
    band = [d for d in range(-n, m + 1) if uneven(d) + uneven(m - n - d) <= most]
    if not band:
        return None
    rest = [[_NEVER] * (m + 2) for _ in range(n + 2)]
    rest[n][m] = 0
    for i in range(n, -1, -1):
        for j in range(min(m, i + band[-1]), max(0, i + band[0]) - 1, -1):
            options = [rest[i][j]]
            if i < n:
                options.append(DELETE + rest[i + 1][j])
            if j < m and target[j] != "s":
                options.append(INSERT + rest[i][j + 1])
            if i < n and j < m:
                options.append(_match(rows[i], target[j])[0] + rest[i + 1][j + 1])
            rest[i][j] = min(options)
    if rest[0][0] > most:
        return None
    i = j = 0
    audit = []
    while i < n or j < m:
        if i < n and rest[i][j] == DELETE + rest[i + 1][j]:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and rest[i][j] == INSERT + rest[i][j + 1]:
            audit.append("I")
            j += 1
        else:
            audit.append(_match(rows[i], target[j])[1])
            i, j = i + 1, j + 1
    return rest[0][0], "".join(audit)


def _folded(rows: str) -> tuple[int, str]:
    """As ``repair_of``, with the tables of all lengths folded into one: what is left to do depends only on the role due next.

    States: nothing kept yet, only the system turn, user due after a whole pair, assistant due.
    """
    moves = {0: [("s", 1), ("u", 3)], 1: [("u", 3)], 2: [("u", 3)], 3: [("a", 2)]}

    def insertions(row: list[int]) -> list[int]:
        for _ in range(3):
            row = [min([row[s], *[INSERT + row[to] for role, to in moves[s] if role != "s"]]) for s in range(4)]
        return row

    rest = [insertions([0, _NEVER, 0, _NEVER])]
    for row in reversed(rows):
        below = rest[-1]
        rest.append(insertions([
            min([DELETE + below[s], *[_match(row, role)[0] + below[to] for role, to in moves[s]]]) for s in range(4)]))
    rest.reverse()
    audit, i, state = [], 0, 0
    while i < len(rows) or rest[i][state]:
        left = rest[i][state]
        options = [("I", i, to) for role, to in moves[state] if role != "s" and left == INSERT + rest[i][to]]
        if i < len(rows):
            options += [("D", i + 1, state)] if left == DELETE + rest[i + 1][state] else []
            for role, to in moves[state]:
                cost, letter = _match(rows[i], role)
                options += [(letter, i + 1, to)] if left == cost + rest[i + 1][to] else []
        letter, i, state = min(options)
        audit.append(letter)
    return rest[0][0], "".join(audit)


@lru_cache(maxsize=1 << 16)
def repair_of(rows: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns that may stay, one letter each."""
    if len(rows) >= LONG:
        return _folded(rows)
    n = len(rows)
    best = (DELETE * n, "D" * n)
    lengths = range(2, n + DELETE * n // INSERT + 1)
    for m in sorted(lengths, key=lambda m: abs(m - n)):
        found = _aligned(rows, "s" * (m % 2) + "ua" * (m // 2), best[0])
        best = min(best, found or best)
    return best


def edits_of(turns: str) -> tuple[int, str, list[str]]:
    """Cost, audit and each turn's step for turns given as letters, ``-`` for one that has to go.

    A step tells what takes the turn's place: K itself, U or A itself as user or assistant, u or a a new empty turn.
    """
    cost, audit = repair_of(turns.replace("-", ""))
    letters: list[str] = []
    at = 0
    for letter in audit:
        while at < len(turns) and turns[at] == "-":
            letters.append("D")
            at += 1
        letters.append(letter)
        at += letter != "I"
    letters += "D" * (len(turns) - at)
    steps, at, due = [""] * len(turns), 0, "u"
    for letter in letters:
        if letter != "D":
            role = turns[at].lower() if letter == "K" else due
            steps[min(at, len(turns) - 1)] += {"I": role, "K": "K", "R": role.upper()}[letter]
            due = "a" if role == "u" else "u"
        at += letter != "I"
    return cost + DELETE * turns.count("-"), "".join(letters), steps


def inspect(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) with place, fault and letter.

    ``place`` counts a conversation's turns from 1 in order of turn, NULL first; equal numbers are ordered by role and
    text.  ``fault`` is a turn's first of blank (only white space), duplicate (role and text as in an earlier turn) and
    truncated (no full stop, exclamation or question mark at its end), else NULL.  A NULL role or text reads as empty.
    ``letter`` is what ``edits_of`` takes.  Turns without a conv_id belong to no conversation and are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    end = F.rtrim("text", F.lit(_SPACE))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    first = F.left("role", F.lit(1))
    letter = F.when(first.isin("s", "u", "a"), first).otherwise("o")
    return (
        rows.withColumn("place", F.row_number().over(order))
        .withColumn("fault", F.when(end == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
                    .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
        .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "-")
                    .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
    )


def plan(inspected: DataFrame) -> DataFrame:
    """Per conversation: gaps in its numbering, turns by fault, neighbours out of turn, and the repair.

    gaps, blank, duplicate, truncated, illegal and cost are numbers; audit has the letters of the edits in order (Keep,
    Rerole, Delete, Insert); steps has one entry per turn (see ``edits_of``).
    """
    order = Window.partitionBy("conv_id").orderBy("place")
    pair = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    told = inspected.select(
        "conv_id", "turn", "fault", F.struct("place", "letter").alias("at"),
        ((F.col("place") > 1) & ~pair.isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new"),
    ).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list("at")), lambda x: x.letter), "").alias("letters"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [edits_of(x.as_py()) for x in batch.column("letters")]
            cost, audit, steps = zip(*found) if found else ((), (), ())
            yield pa.record_batch({
                **{c: batch.column(c) for c in batch.schema.names if c != "letters"}, "cost": pa.array(cost, pa.int64()),
                "audit": pa.array(audit, pa.string()), "steps": pa.array(steps, pa.list_(pa.string()))})

    kind = told.schema["conv_id"].dataType.simpleString()
    numbers = "".join(f", {c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return told.mapInArrow(run, f"conv_id {kind}{numbers}, audit string, steps array<string>")


def repaired(inspected: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations' turns: conv_id, place and part (their order), role and text."""
    step = F.get("steps", F.col("place") - 1)
    rows = inspected.join(plans.select("conv_id", "steps"), "conv_id").select(
        "conv_id", "place", "role", "text", F.posexplode(F.filter(F.split(step, ""), lambda x: x != "")).alias("part", "edit"))
    return rows.select(
        "conv_id", "place", "part",
        F.when(F.col("edit") == "K", F.col("role")).when(F.upper("edit") == "U", "user").otherwise("assistant").alias("role"),
        F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))


def digest(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines joined by newlines; its turns pass through one at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            ids, sums = [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if sha is None or conv != now:
                    if sha is not None:
                        ids.append(now)
                        sums.append(sha.hexdigest())
                    now, sha = conv, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            yield pa.record_batch({"conv_id": pa.array(ids, batch.schema.field("conv_id").type), "sha256": pa.array(sums, pa.string())})
        if sha is not None:
            yield pa.record_batch({"conv_id": pa.array([now], batch.schema.field("conv_id").type), "sha256": [sha.hexdigest()]})

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "role", "text")
            .mapInArrow(run, f"conv_id {kind}, sha256 string"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plan of every conversation and the turns of the repaired ones, both from stored tables.

    Conversations whose turns all go have a plan but no repaired turns.  Without turns both tables are empty.
    """
    kept = store(turns.sparkSession)
    inspected = kept.materialize(inspect(turns), "inspected")
    plans = kept.materialize(plan(inspected), "plans")
    return plans, repaired(inspected, plans)
