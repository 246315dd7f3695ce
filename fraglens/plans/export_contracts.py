"""Declared contracts of the published documents.

A document passes when its schema equals the declared one and every value keeps the rules that the declaration implies.
The rules come from walking the declared type, so they hold at every level, inside arrays and structs too: a ``not null`` field is
required, a field named in ENUMS holds one of its values, one named in RANGES lies within its limits, and whole numbers,
which are all counts or ranks, aren't negative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.config import SIGNAL_ORDER, TIER_ORDER
from fraglens.operators.checks import CHECK_SCHEMA

LEVELS = ("low", "medium", "high")
ENUMS = {"severity_tier": TIER_ORDER, "confidence": LEVELS, "bucket": LEVELS, "status": ("ok", "degraded", "failed"), "signal_name": SIGNAL_ORDER}
RANGES = {"contribution": (0, 100)}

CONTRACTS = {
    "leaderboard":
        "ecosystem string not null, package_name string not null, slug string not null, rank_within_ecosystem int not null, "
        "importance_score double, fragility_score double, risk_score double, importance_percentile double, "
        "severity_tier string not null, confidence string not null, flagged boolean not null, signals_above_threshold int, signal_name string",
    "package_details":
        "ecosystem string not null, package_name string not null, slug string not null, snapshot_week date, methodology_version string, "
        "registry_url string not null, repository_url string, "
        "mapping struct<points: int not null, bucket: string not null, rationale: array<string>> not null, is_eligible boolean, "
        "exclusion_reason string, severity_tier string not null, confidence string not null, flagged boolean, importance_score double, "
        "fragility_score double, risk_score double, rank_within_ecosystem int, "
        "signals array<struct<signal_name: string not null, contribution: double not null, evidence: string not null>> not null, "
        "last_commit_date date",
    "snapshot_metadata":
        "ecosystem string not null, snapshot_week date not null, package_count bigint not null, source_statuses array<string> not null",
    "coverage":
        "ecosystem string not null, snapshot_week date not null, methodology_version string not null, tracked bigint, eligible bigint, "
        "flagged bigint, excluded_unmappable bigint, excluded_archived bigint, excluded_too_new bigint, excluded_stub_types bigint",
    "source_health":
        "source_name string not null, snapshot_week date not null, source_category string, status string not null, stale boolean not null, "
        "failure_count bigint, row_count bigint, last_success_at timestamp",
    "weekly_summary":
        "snapshot_week date not null, methodology_version string not null, total_flagged bigint not null, flagged_by_ecosystem string not null, "
        "findings string not null, headline string not null",
}

Find = Callable[[Callable[[Column], Column]], Column]


def _rules(kind: T.DataType, path: str, find: Find) -> Iterator[tuple[str, Column]]:
    """Name and violation of each rule in a value of type ``kind``; ``find(test)`` tells whether any such value of a row fails a test."""
    if isinstance(kind, T.ArrayType):
        yield from _rules(kind.elementType, path, lambda test: find(lambda array: F.exists(array, test)))
    if not isinstance(kind, T.StructType):
        return
    for field in kind.fields:
        name = f"{path}.{field.name}".strip(".")
        # a NULL struct has no fields that could be missing
        at = lambda test, f=field.name: find(lambda value: value.isNotNull() & F.coalesce(test(value.getField(f)), F.lit(False)))
        if not field.nullable:
            yield f"required:{name}", at(lambda v: v.isNull())
        if field.name in ENUMS:
            yield f"enum:{name}", at(lambda v, allowed=ENUMS[field.name]: ~v.isin(*allowed))
        if field.name in RANGES:
            yield f"range:{name}", at(lambda v, limits=RANGES[field.name]: ~v.between(*limits))
        if isinstance(field.dataType, T.IntegralType):
            yield f"non_negative:{name}", at(lambda v: v < 0)
        yield from _rules(field.dataType, name, at)


def check_document(df: DataFrame, name: str, ddl: str) -> DataFrame:
    """One row per rule of a document with the rows that break it; only ``schema_matches`` if the schema isn't the declared one."""
    declared = T.StructType.fromDDL(ddl)
    same = df.schema.simpleString() == declared.simpleString()
    shape = df.sparkSession.createDataFrame([(name, "schema_matches", 0 if same else 1)], CHECK_SCHEMA)
    if not same:
        return shape
    whole = F.struct(*[F.col(c) for c in df.columns])
    rules = dict(_rules(declared, "", lambda test: test(whole)))
    counts = df.agg(*[F.count_if(broken).alias(f"_{i}") for i, broken in enumerate(rules.values())])
    rows = [F.struct(F.lit(name).alias("table_name"), F.lit(rule).alias("check_name"), F.col(f"_{i}").alias("violations"))
            for i, rule in enumerate(rules)]
    return shape.unionByName(counts.select(F.inline(F.array(*rows))))
