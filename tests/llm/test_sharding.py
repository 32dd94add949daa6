"""Sharding: groups stay together, loads are near equal, slots are gapless."""

from __future__ import annotations

import collections
import random
import zlib

import pytest

from postyard.llm.sharding import assign_shards, longest_first


def test_largest_item_goes_to_the_least_loaded_shard():
    assert longest_first([(1, 4), (2, 9), (3, 5), (4, 1)], 2) == [(2, 0), (3, 1), (1, 1), (4, 0)]


def test_schedule_equals_a_search_of_all_shards_for_each_item():
    rng = random.Random(8)
    for shards in (1, 3, 24):
        items = [(i, rng.choice([0, 1, 7, 7, rng.randint(1, 500)])) for i in range(200)]
        loads, wanted = [0] * shards, {}
        for item, size in sorted(items, key=lambda x: (-x[1], x[0])):
            wanted[item] = loads.index(min(loads))
            loads[wanted[item]] += size
        assert dict(longest_first(items, shards)) == wanted


@pytest.mark.parametrize("items_per_shard", [1, 8, 1024])
def test_every_row_is_placed_and_copies_stay_together(spark, items_per_shard):
    rng = random.Random(5)
    texts = ["", None, "é" * 40, "one copy", "one copy"] + ["w" * rng.randint(1, 300) + str(i) for i in range(400)]
    texts += ["hot " * 20] * 90
    rows = [(i % 480, t, 7) for i, t in enumerate(texts)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string, shard int"), 5,
                          items_per_shard).collect()
    size = lambda t: len((t or "").encode()) + 8
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in found) == sorted(
        (i, size(t), zlib.crc32((t or "").encode())) for i, t, _ in rows)
    shards = collections.defaultdict(set)
    slots = collections.defaultdict(list)
    loads = collections.Counter()
    for r in found:
        shards[r.text_crc32].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r["size"]
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    if items_per_shard == 1024:  # every group is an item of its own
        groups = collections.Counter()
        for _, text, _ in rows:
            groups[text or ""] += size(text)
        wanted = collections.Counter()
        for key, shard in longest_first(list(groups.items()), 5):
            wanted[shard] += groups[key]
        assert sorted(loads.values()) == sorted(wanted.values())


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
