"""Turns raw documents into a tokenised training mix: clean, free of toxic text and near copies, weighted by source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm import bpe, mixing, near_duplicates, quality, toxicity
from fraglens.llm.common import store, table, without


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rated = quality.rate(docs, table(spark, sf_dir, "labels"))
    return without(docs, rated.where(~F.col("kept")).select(F.col("doc_id").alias("id")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic."""
    scored = toxicity.score(docs, table(spark, sf_dir, "labels"))
    return without(docs, scored.where("predicted = 1").select(F.col("doc_id").alias("id")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near copies."""
    joined = near_duplicates.join(docs)
    return without(docs, joined.where("component_id <> doc_id").select(F.col("doc_id").alias("id")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.repeat(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of each document's byte-level BPE encoding."""
    return bpe.digest(docs)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_copies),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored and read again as the next one's input."""
    kept, docs = store(spark), table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = kept.materialize(stage(spark, docs, sf_dir), f"stage-{i}")
    return docs
