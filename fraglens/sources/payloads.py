"""Landed fetch responses: choosing the fetch to read, auditing and parsing.

A payload is JSON text; parsing is ``from_json`` against a minimal declared
schema so that only the fields the job reads are materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_COLUMNS = ("source_name", "target", "fetch_id", "fetched_at", "outcome", "payload")


def is_json_object(payload: str = "payload"):
    """True when the text is one complete JSON object and nothing else.

    Spark's JSON functions stop reading after the first value.  Inside an
    array and inside an object, any text after that value breaks at least one
    of the two, so truncated text and trailing text are both found.
    """
    text = F.col(payload)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    whole = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(text.rlike(r"^\s*\{") & alone & whole, F.lit(False))


def latest_fetch_per_target(landed: DataFrame) -> DataFrame:
    """One row per (source_name, target): the greatest fetched_at, ties to the greater fetch_id.

    A grouped ``max_by`` keeps one candidate per group in each map task
    (partial aggregation), so targets fetched many times never shuffle all
    their copies.
    """
    return (
        landed.groupBy("source_name", "target")
        .agg(
            F.max_by(
                F.struct("fetch_id", "fetched_at", "outcome", "payload"),
                F.struct("fetched_at", "fetch_id"),
            ).alias("f")
        )
        .select("source_name", "target", "f.fetch_id", "f.fetched_at", "f.outcome", "f.payload")
    )


def payload_status(outcome: str = "outcome", payload: str = "payload"):
    """'empty' (not ok, NULL or blank), 'malformed' (ok but not one JSON object) or 'parsed'."""
    o, p = F.col(outcome), F.col(payload)
    return (
        F.when((o != "ok") | o.isNull() | p.isNull() | ~p.rlike(r"\S"), F.lit("empty"))
        .when(~is_json_object(payload), F.lit("malformed"))
        .otherwise(F.lit("parsed"))
    )


def landed_payload_audit(landed: DataFrame) -> DataFrame:
    """Classify every landed fetch as parsed, malformed or empty and mark the one later steps read."""
    latest = (
        landed.groupBy("source_name", "target")
        .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("f"))
        .select("f.fetch_id", F.lit(True).alias("is_latest"))
    )
    return (
        landed.select("fetch_id", "source_name", "target", "outcome", payload_status().alias("status"))
        .join(latest, "fetch_id", "left")
        .select(
            "fetch_id", "source_name", "target", "outcome", "status",
            F.coalesce("is_latest", F.lit(False)).alias("is_latest"),
        )
    )


def audit_counts(audit: DataFrame) -> DataFrame:
    """Counts per source and status, for the run report."""
    return audit.groupBy("source_name", "status").agg(F.count(F.lit(1)).alias("fetches"))


def malformed_payloads(landed: DataFrame) -> DataFrame:
    """The malformed payloads with their fetch ids, to be quarantined instead of read."""
    return landed.where(payload_status() == "malformed").select(
        "fetch_id", "source_name", "target", "fetched_at", "payload"
    )


def with_status(latest: DataFrame) -> DataFrame:
    """``latest`` with its payload status, computed here unless already present."""
    return latest if "status" in latest.columns else latest.withColumn("status", payload_status())


def latest_parsed(latest: DataFrame, source_name: str) -> DataFrame:
    """Latest fetches of one source whose payload is an ok, parsable JSON object."""
    return with_status(latest).where((F.col("source_name") == source_name) & (F.col("status") == "parsed"))
