"""Repeated passages against a count of every string of the given length."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from postyard.llm.repeated_passages import anchored_runs, without_repeats


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        removed = [False] * len(d)
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                removed[i:i + length] = [True] * length
        kept = bytes(b for b, r in zip(d, removed) if not r)
        yield len(d), sum(removed), sum(r and not p for r, p in zip(removed, [False, *removed])), hashlib.sha256(kept).hexdigest()


def test_chunks_do_not_change_anchors():
    data = np.frombuffer(random.Random(1).randbytes(3000), np.uint8) % 7
    anchors = lambda runs: {p: r[0] for r in runs for p in range(r[1], r[2] + 1)}
    assert anchors(anchored_runs(data, 60, 97)) == anchors(anchored_runs(data, 60))
    assert sorted(anchors(anchored_runs(data, 60, 97))) == list(range(2941))


@pytest.mark.parametrize("length", [400, 60])
def test_removed_bytes_equal_a_full_count(spark, length):
    rng = random.Random(length)
    text = lambda n: "".join(rng.choices("ab cé", k=n))
    shared = [text(rng.randint(length // 2, 3 * length)) for _ in range(6)]
    texts = [None, "", text(length - 1), "a" * (3 * length), text(length) * 3, text(2) * length]
    for _ in range(40):
        parts = [rng.choice([text(rng.randint(0, length)), rng.choice(shared)]) for _ in range(rng.randint(1, 5))]
        texts.append("".join(parts))
        if rng.random() < .3:
            at = rng.randrange(len(texts[-1]) + 1)
            texts.append(texts[-1][:at] + "x" + texts[-1][at + 1:])
    texts += [texts[10]] * 3
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id bigint, text string, lo int, runs int")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in without_repeats(docs, length).collect()}
    assert found == dict(enumerate(expected(texts, length)))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "ab" * 250), (1, "x" * 399), (1, "x" * 399), (2, "yz" + "q" * 398),
                                  (2, "yz" + "q" * 398), (None, None)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in without_repeats(docs).collect()) == [
        (0, 0, 0), (0, 500, 500), (1, 399, 0), (1, 399, 0), (2, 400, 400), (2, 400, 400)]
    assert without_repeats(docs.where("false")).count() == 0
