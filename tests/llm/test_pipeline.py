"""The corpus pipeline on a small corpus: what each stage must remove is gone after it, clean
documents stay, and odd rows do no harm. The planted texts are made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postyard.llm.corpus import DOCUMENT_COLUMNS, read_corpus

STAGES = dict(corpus_pipeline.STAGES)
CLEAN = ("The ferry to the northern islands leaves at seven in the morning and returns after dark, so pack a warm coat, "
         "some bread and a good book for the long hours on deck.")


def documents(spark, rows: dict):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows.items()],
                                 "doc_id bigint, text string, lang string, source string, n_chars int")


def kept(spark, stage: str, rows: dict, base: str = "") -> dict:
    return {r.doc_id: r.text for r in STAGES[stage](spark, documents(spark, rows), base).collect()}


@pytest.fixture(scope="module")
def base() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_stages_keep_the_columns_and_the_clean_documents(spark, base):
    docs = read_corpus(spark, base, "documents").cache()
    assert len(corpus_pipeline.STAGES) == 5
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, base)
        assert out.columns == DOCUMENT_COLUMNS, name
        assert 0.6 * docs.count() < out.count() <= docs.count(), name


def test_the_classifier_drops_documents_marked_as_poor(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels")
    left = STAGES["quality classifier"](spark, docs, base).select("doc_id", F.lit(True).alias("stays"))
    shares = {r.quality: r.share for r in labels.join(docs, "doc_id").join(left, "doc_id", "left").groupBy("quality").agg(
        F.avg(F.coalesce("stays", F.lit(False)).cast("int")).alias("share")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.1


def test_near_copies_go_and_one_stays(spark):
    copies = {i: CLEAN * 3 + f" Ticket {i}." for i in range(5)}
    left = kept(spark, "near duplicates", copies | {10: CLEAN[::-1], 11: None, 12: ""})
    assert len(left.keys() & copies.keys()) == 1
    assert left.keys() >= {10, 11, 12}


def test_benchmark_passages_go(spark, base):
    item = next(r.text for r in read_corpus(spark, base, "benchmark").collect() if len((r.text or "").split()) >= 12)
    assert kept(spark, "decontamination", {1: f"{CLEAN} {item} {CLEAN}", 2: CLEAN, 3: None}, base) == {2: CLEAN, 3: None}


def test_secrets_go_and_their_documents_stay(spark, base):
    secret = "AKIA" + "QZ7K4M2X9P1RT6WB"
    docs = read_corpus(spark, base, "documents").where("doc_id < 200").select(*DOCUMENT_COLUMNS)
    planted = documents(spark, {10 ** 9: f"{CLEAN} key {secret} end", 10 ** 9 + 1: CLEAN})
    left = STAGES["secret scan"](spark, docs.unionByName(planted.withColumn("n_chars", F.col("n_chars").cast(
        docs.schema["n_chars"].dataType))), base)
    found = {r.doc_id: r.text for r in left.where(F.col("doc_id") >= 10 ** 9).collect()}
    assert secret not in found[10 ** 9] and found[10 ** 9].startswith(CLEAN)
    assert found[10 ** 9 + 1] == CLEAN


def test_odd_rows_pass_every_stage(spark, base):
    docs = read_corpus(spark, base, "documents").where("doc_id < 60").select(*DOCUMENT_COLUMNS)
    odd = spark.createDataFrame(
        [(None, CLEAN, None, None, None), (None, None, None, None, None), (10 ** 9, "", "", "", 0),
         (2 ** 60 + 1, CLEAN + " word" * 60_000, "en", "web", 0), (10 ** 9 + 2, "once more", "en", "web", 9),
         (10 ** 9 + 2, "once more", "en", "web", 9)], docs.schema)
    rows = docs.unionByName(odd)
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, rows, base)
        assert 0 < made.count(), name
        assert stage(spark, rows.where("false"), base).count() == 0, name


def test_run_packs_what_is_left(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pieces = corpus_pipeline.run(spark, base)
    assert 0 < pieces.select("doc_id").distinct().count() < read_corpus(spark, base, "documents").count()
