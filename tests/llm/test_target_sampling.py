"""Resampling against a plain version on small rows, and the search for the cutoff alone."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from postyard.llm.target_sampling import bracketed, draw_highest, resampled

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, row int"  # names that the result or its steps use too


def plain(docs: list[tuple], target: list[str], longest: int, buckets: int, share: int, least: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def found(text):
        words = WORD.findall((text or "").translate(lower))
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                       for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    all_runs = [b for _, text in docs for b in found(text)[1]]
    wanted = [b for text in target for b in found(text)[1]]
    gain = [math.floor(1000 * math.log((wanted.count(b) + 1) * (len(all_runs) + buckets)
                                       / ((all_runs.count(b) + 1) * (len(wanted) + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        words, runs = found(text)
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        name = "null" if doc_id is None else doc_id
        h = int(hashlib.sha256(f"2024:{name}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, len(words)])
    eligible = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(eligible[:share * len(eligible) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, longest):
    rng = random.Random(longest)
    words = ["alpha", "Beta", "γάμμα", "DELTA9", "Épsilon", "zeta"]
    texts = [rng.choice([" ", "--", "\n"]).join(rng.choices(words, k=rng.randrange(12))) for _ in range(150)]
    docs = [*enumerate(texts), (None, "alpha beta zeta"), (2 ** 60 + 1, "Beta " * 30_000), (500, None), (501, ""), (502, "...")]
    docs += [(7, texts[7])] * 3  # repeated rows
    target = ["alpha beta alpha", "Γάμμα alpha", "", None]
    made = resampled(spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA),
                     spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id int, text string"),
                     share_percent=35, min_words=3, longest=longest, buckets=50)
    assert made.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, made.collect()), key=str) == plain(docs, target, longest, 50, 35, 3)


def test_no_documents_and_no_target(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampled(none, none).collect() == []
    assert len(resampled(spark.createDataFrame([(1, "a b", "", 0)], SCHEMA), none).collect()) == 1


@pytest.mark.parametrize("spread", [1, 3, 10 ** 6])
def test_exactly_the_highest_are_drawn_among_many_ties(spark, spread):
    scores = spark.range(20_000, numPartitions=4).select(
        F.col("id").alias("row"), (F.col("id") % 700).alias("doc_id"), (F.hash("id") % spread).cast("long").alias("score"))
    everything = sorted((-r.score, r.doc_id, r.row) for r in scores.collect())
    for wanted in (0, 1, 77, 10_000, 19_999, 20_000):
        drawn = [(-r.score, r.doc_id, r.row) for r in scores.where(draw_highest(scores, wanted, 20_000)).collect()]
        assert sorted(drawn) == everything[:wanted]


def test_only_a_bracket_around_the_cutoff_is_sorted(spark):
    scores = spark.range(50_000).select(F.col("id").alias("score"))
    bracket, above = bracketed(scores, 5_000, 50_000)
    assert bracket.count() < 1_500
    assert above < 5_000 <= above + bracket.count()
