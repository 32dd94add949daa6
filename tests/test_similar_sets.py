"""Similar sets against a comparison of every pair."""

from __future__ import annotations

import random

import pytest

from postyard.operators.similar_sets import _met, similar_sets


def compared(sets: dict[int, set], percent: int, min_items: int) -> dict[int, tuple[int, int, int]]:
    sets = {o: s for o, s in sets.items() if len(s) >= min_items}
    return {o: (len(s), sum(s == t for p, t in sets.items() if p != o),
                sum(100 * len(s & t) >= percent * len(s | t) for p, t in sets.items() if p != o)) for o, s in sets.items()}


@pytest.mark.parametrize("percent, min_items", [(50, 1), (80, 3), (100, 1), (34, 2)])
def test_counts_equal_those_of_all_pairs(spark, percent, min_items):
    rng = random.Random(percent)
    models = [{f"t{rng.randrange(60)}" for _ in range(rng.randint(1, 20))} for _ in range(12)]
    sets = {}
    for owner in range(260):
        # A third of all owners hold the same set, and one item is in nearly every set.
        chosen = set(models[0]) if owner % 3 == 0 else {t for t in rng.choice(models) if rng.random() < .9}
        chosen |= {f"t{rng.randrange(60)}" for _ in range(rng.randrange(3))} if owner % 3 else set()
        sets[owner] = chosen | ({"hot"} if rng.random() < .95 or owner % 3 == 0 else set())
    rows = [(o, i) for o, s in sets.items() for i in s] + [(1, i) for i in sets[1]] + [(None, "hot"), (5, None), (999, None)]
    found = similar_sets(spark.createDataFrame(rows, "owner long, item string"), percent, min_items).collect()
    assert {r.owner: (r.items, r.same, r.similar) for r in found} == compared(sets, percent, max(min_items, 1))


def test_sets_of_few_common_items_meet_few_others(spark):
    """All sets draw from the same 60 items, so any two are likely to share one."""
    rng = random.Random(3)
    sets = sorted({tuple(sorted(rng.sample(range(60), 8))) for _ in range(600)})
    kinds = spark.createDataFrame(list(enumerate(sets)), "kind long, items array<long>")
    met = {tuple(r) for r in _met(kinds, 50).collect()}
    similar = {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if 2 * len({*a} & {*b}) >= len({*a} | {*b})}
    assert similar <= met and len(met) < len(sets) ** 2 / 100


@pytest.mark.parametrize("percent", [3, 10, 50, 93])
def test_large_and_small_sets_meet(spark, percent):
    rng = random.Random(percent)
    sets = {n: {f"t{i}" for i in range(n) if rng.random() < .97} for n in (1, 2, 3, 4, 6, 7, 11, 12, 13, 25, 27, 60, 62, 110, 118, 230)}
    sets = {o: s for o, s in sets.items() if s and (percent >= 50 or len(s) < 30)}
    found = similar_sets(spark.createDataFrame([(o, i) for o, s in sets.items() for i in s], "owner long, item string"), percent)
    assert {r.owner: (r.items, r.same, r.similar) for r in found.collect()} == compared(sets, percent, 1)


def test_no_items_give_no_rows(spark):
    assert similar_sets(spark.createDataFrame([], "owner long, item string")).collect() == []
