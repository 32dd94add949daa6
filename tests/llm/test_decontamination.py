"""Decontamination against a plain search for every window in every document."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from postyard.llm.decontamination import benchmark_windows, contamination_report, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(doc, items):
    own, hit, names = words(doc), set(), set()
    for item_id, text in items:
        item = words(text)
        n = min(10, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                names.add("" if item_id is None else str(item_id))
    return (len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["Alpha", "beta", "Éa", "éa", "x1", "the,", "of"]) for _ in range(n))
    long = [text(40) for _ in range(6)]
    items = [(i, t) for i, t in enumerate(long)] + [(10, "one two THREE"), (2, text(15)), (None, text(12)), (11, ""),
                                                    (12, None), (13, "É short"), (14, long[0])]
    docs = [None, "", " . ", "one", "One, two; three four", "é short", "É short É short", text(3000)]
    docs += [text(30) + ". " + (rng.choice(items)[1] or "")[:120] + " " + text(9) for _ in range(40)]
    rows = [(i, d, "clash", 1) for i, d in enumerate(docs)] + [(3, "one", "clash", 1), (None, long[1], "clash", 1),
                                                              (None, "clean", "clash", 1)]
    return rows, items


def test_report_equals_a_plain_search(spark, tables):
    rows, items = tables
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, words string, length int")
    found = contamination_report(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((i, *expected(t, items)) for i, t, *_ in rows), key=str)


def test_only_contaminated_documents_go(spark, tables):
    rows, items = tables
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, words string, length int")
    left = drop_contaminated(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted(
        (r for r in rows if not expected(r[1], items)[-1]), key=str)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id bigint, text string, words string, length int")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert contamination_report(docs, none).where("contaminated").count() == 0
    assert contamination_report(docs.where("false"), none).count() == 0


def test_a_passage_of_very_many_items_is_sent_as_one_window(spark):
    shared = "Choose the one best answer to the question given below now"
    items = spark.range(100_000).select(F.col("id").alias("item_id"), F.lit(shared).alias("text"))
    windows, _ = benchmark_windows(items)
    assert sorted(windows.columns) == ["number", "window"] and windows.count() == 2
    docs = spark.createDataFrame([(i, f"{i} {shared}") for i in range(30)] + [(99, "clean")], "doc_id bigint, text string")
    found = contamination_report(docs, items).groupBy("n_items", "items_sha256", "contaminated").count().collect()
    everything = hashlib.sha256(",".join(sorted(map(str, range(100_000)))).encode()).hexdigest()
    assert sorted(map(tuple, found)) == [(0, hashlib.sha256(b"").hexdigest(), False, 1), (100_000, everything, True, 30)]
