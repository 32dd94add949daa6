"""Near duplicates against all pairs of shingle sets, and components against union-find."""

from __future__ import annotations

import random
import re

import pytest

from postyard.operators.components import connected_components
from postyard.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    linked = [e for e in edges if e[0] != e[1]]
    assert {r.node: r.component for r in found} == roots({n for e in linked for n in e}, linked)
    assert len(found) == len({n for e in linked for n in e})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(4, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 7)))
    texts = [None, "", " \n", "one", "ONE", "one\ttwo", "É", "é", "one two"]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([6, 40, 200, 900]))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 45))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy).upper() if rng.random() < .1 else " \n".join(copy))
    rng.shuffle(texts)
    return [(i, t, "clash", None) for i, t in enumerate(texts)]


def test_classes_equal_all_pairs(spark, rows):
    sets = {i: shingles(t) for i, t, *_ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node string, bands string")
    found = {r.doc_id: r for r in near_duplicate_classes(docs).collect()}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == roots(sets, links)
    left = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert left == {i for i, top in roots(sets, links).items() if i == top}


def test_copies_linked_only_through_their_base_are_one_class(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(303)]
    texts = [" ".join(base)]
    for n in range(1000):
        copy = list(base)
        for k, place in enumerate(rng.sample(range(5, 295, 5), 6)):
            copy[place] = f"x{n}_{k}"
        texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert all(alike(sets[0], s) >= 0.8 for s in sets)
    assert sum(alike(a, b) >= 0.8 for a, b in zip(sets[1:], sets[2:])) < 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.component_id for r in near_duplicate_classes(docs).collect()} == {0}


def test_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (5, "a b c d e"), (5, "a b c d e"), (None, None)],
                                 "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_classes(docs).collect()) == [
        (0, 0), (0, 5), (5, 5), (5, 5)]
    assert near_duplicate_classes(docs.where("false")).count() == 0


def test_one_row_of_each_class_is_kept(spark):
    one, two, three = "a b c d e", "f g h i j", "k l m n o"
    rows = [(5, one), (5, one), (6, one), (None, one), (None, two), (None, two), (5, three), (5, three.upper()),
            (8, ""), (8, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = [(r.doc_id, r.text and r.text.lower()) for r in drop_near_duplicates(docs).collect()]
    assert sorted(left, key=repr) == sorted([(5, one), (None, two), (5, three), (8, ""), (8, ""), (None, None)], key=repr)
