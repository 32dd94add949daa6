"""Owners of sets that have most of their items in common."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postyard.operators.common import dealt_by_key
from postyard.session import cut_lineage


# A key is made of this many items as long as the sets it stands for may lack so many others.
# Keys of more items bring fewer different sets together, but their number grows faster.
MOST_LACKING = {3: 12, 2: 50}


def _share_of(percent: int, whole: Column, total: int = 100) -> Column:
    """``percent`` of ``whole`` in parts of ``total``, rounded up."""
    return F.floor((whole * percent + (total - 1)) / total)


def _key_sizes(percent: int) -> list[tuple[int, int, int]]:
    """``first, last, items``: pairs of sets that need ``first`` to ``last`` items in common meet
    over keys of so many items."""
    last = {items: lacking * percent // max(100 - percent, 1) for items, lacking in MOST_LACKING.items()}
    starts = sorted({1, 2, 3, last[3] + 1, last[2] + 1})
    return [(first, after - 1, next((n for n in (3, 2) if n <= first <= last[n]), 1))
            for first, after in zip(starts, [*starts[1:], 1 << 31])]


def _keys(kinds: DataFrame, percent: int, first: int, last: int, items: int) -> DataFrame:
    """``key, kind, size, left``: all choices of ``items`` items that can be the rarest ones which
    a set has in common with a similar one, and how many items follow them."""
    size = F.size("items")
    needed = F.greatest(F.lit(first), _share_of(percent, size)).cast("int")
    keys = kinds.where((size >= first) & (needed <= last)).select(
        "kind", "items", (size - needed).alias("lacking"), F.lit(0).alias("place"), F.lit(first).cast("bigint").alias("key"))
    for n in range(1, items + 1):
        places = F.when(F.col("place") < F.col("lacking") + n, F.sequence(F.col("place") + 1, F.col("lacking") + n))
        keys = keys.select("kind", "items", "lacking", "key", F.explode(places).alias("place")).withColumn(
            "key", F.xxhash64("key", F.get("items", F.col("place") - 1)))
    return keys.select("key", "kind", size.alias("size"), (size - F.col("place")).alias("left"))


def _met(kinds: DataFrame, percent: int) -> DataFrame:
    """``kind_a, kind_b``: every pair of similar sets, and few others."""
    found = []
    for first, last, items in _key_sizes(percent):
        keys = _keys(kinds, percent, first, last, items)
        a, b = (keys.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("kind", "size", "left")]) for side in "ab")
        needed = _share_of(percent, F.col("size_a") + F.col("size_b"), 100 + percent)
        found.append(dealt_by_key(a).join(b, "key").where(
            (F.col("kind_a") < F.col("kind_b")) & needed.between(first, last)
            & (F.least("left_a", "left_b") + items >= needed)).select("kind_a", "kind_b"))
    return reduce(DataFrame.unionByName, found).distinct()


def similar_sets(items: DataFrame, percent: int = 50, min_items: int = 1) -> DataFrame:
    """``owner, items, same, similar``: for each owner with at least ``min_items`` distinct
    items how many it has, how many others have exactly these, and how many others have a
    similar set: one that shares at least ``percent`` of all items that either of them has.
    ``items`` holds ``owner`` and ``item``; rows without either are left out.

    Owners of equal sets are counted together and compared once. Two similar sets have their
    rarest common items near the start of both, since each may lack only so many. So sets meet
    over choices of up to three rare items: where everybody uses the same few hundred items, one
    item would bring nearly all sets together, but few of them share three."""
    uses = cut_lineage(items.select("owner", "item").dropna().distinct())
    # Short numbers stand for items, and below for sets. They are stored, so they stay the same.
    counts = cut_lineage(uses.groupBy("item").agg(F.count(F.lit(1)).alias("owners"))
                             .withColumn("number", F.monotonically_increasing_id()))
    sets = cut_lineage(uses.join(counts, "item").groupBy("owner").agg(
        F.sort_array(F.collect_list(F.struct("owners", "number")))["number"].alias("items")).where(F.size("items") >= min_items))
    kinds = cut_lineage(sets.groupBy("items").agg(F.count(F.lit(1)).alias("held_by"))
                            .withColumn("kind", F.monotonically_increasing_id()))

    met = _met(kinds, percent)
    for side in "ab":
        met = met.join(dealt_by_key(kinds.select(*[F.col(c).alias(f"{c}_{side}") for c in kinds.columns])), f"kind_{side}")
    shared = F.size(F.array_intersect("items_a", "items_b"))
    links = cut_lineage(met.where(shared * 100 >= (F.size("items_a") + F.size("items_b") - shared) * percent)
                           .select("kind_a", "kind_b", "held_by_a", "held_by_b"))

    both_ways = links.select(F.col("kind_a").alias("kind"), F.col("held_by_b").alias("others")).unionByName(
        links.select(F.col("kind_b").alias("kind"), F.col("held_by_a").alias("others")))
    others = both_ways.groupBy("kind").agg(F.sum("others").alias("others"))
    found = kinds.join(dealt_by_key(others), "kind", "left")
    same = F.col("held_by") - 1
    return sets.join(dealt_by_key(found), "items").select("owner", F.size("items").alias("items"), same.alias("same"),
                                                          (same + F.coalesce("others", F.lit(0))).alias("similar"))
