"""Empty tables, missing keys, clashing column names, and the whole pipeline on a few documents made up for the test."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from fraglens.llm import bpe, html_text, mixing, quality, toxicity, warc
from fraglens.llm.common import store, without

LABELS = "doc_id long, quality int, toxic int"
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_no_documents_and_no_pages(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = f"{store(spark).folder}/none"
    warc.write(pages, folder)
    for result in (toxicity.score(docs, labels), bpe.digest(docs), quality.rate(docs, labels), mixing.repeat(docs), warc.read(spark, folder),
                   html_text.extract(pages)):
        assert result.collect() == []


def test_a_page_without_id_is_archived(spark):
    pages = spark.createDataFrame([(None, None, "same"), (2, None, "same"), (7, None, "same")], "page_id long, url string, html string")
    folder = f"{store(spark).folder}/archives"
    warc.write(pages, folder)
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read(spark, folder).where("last").collect()}
    assert got == {(None, "response", None, 4), (2, "response", None, 4), (7, "revisit", 2, 4)}


def test_documents_may_have_a_column_named_id(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, id string")
    assert [tuple(r) for r in without(docs, docs.where("doc_id = 1").select("doc_id")).collect()] == [(2, "b")]


def test_pipeline_keeps_clean_documents_once_and_encodes_them(spark, tmp_path):
    pick = random.Random(2)
    common = ["".join(pick.choices("aeioulmnrst", k=pick.randint(2, 8))) for _ in range(400)]
    text = lambda words, n: " ".join(pick.choices(words, k=n)) + "."
    docs = {i: text(common, 120) for i in range(300)}
    docs[300], docs[301] = docs[5], docs[6] + " more words"  # an exact and a near copy
    docs[302], docs[303], docs[304] = "too short", None, "again and again " * 60
    rows = [(i, t, "en", "ab"[i % 2], i, "x") for i, t in docs.items()]
    spark.createDataFrame(rows, DOCS + ", id string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in got}
    assert kept <= set(range(300)) and len(kept) > 200
    assert {r.decoded_sha256 for r in got} <= {hashlib.sha256(docs[i].encode()).hexdigest() for i in kept}
    assert max(sum(r.doc_id == i for r in got) for i in kept) <= 2
