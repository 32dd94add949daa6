"""Result-page chains: pages of a run link to each other through tokens."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postyard.session import cut_lineage


def successors(pages: DataFrame) -> DataFrame:
    """Next page of each page: the smallest page of the same run requested with the
    page's ``next_token`` (exact match)."""
    src = pages.where(F.col("next_token").isNotNull()).select(
        "page_id", "run_id", F.col("next_token").alias("_token"))
    dst = (pages.where(F.col("request_token").isNotNull())
                .groupBy("run_id", F.col("request_token").alias("_token")).agg(F.min("page_id").alias("_succ")))
    return src.join(dst, ["run_id", "_token"]).groupBy("page_id").agg(F.min("_succ").alias("succ"))


def chain_positions(pages: DataFrame, checkpoint_every: int = 3) -> DataFrame:
    """``page_id, run_id, position, broken`` for every page.

    Each run's walk starts at its first page (NULL request token, smallest page id).
    Positions come from pointer doubling: jump tables ``succ^(2^k)`` are built for
    k < K (K = bits of the longest run's page count), then every run's reached set is
    widened from the largest jump down to single steps. A page keeps only its smallest
    distance each round (a later visit cannot reach anything sooner), so cycles end and
    no table outgrows the page table. That is 2K joins in all, whatever the number of
    runs or the length of their chains."""
    pages = pages.select("page_id", "run_id", "request_token", "next_token")
    longest = pages.groupBy("run_id").count().agg(F.max("count")).first()[0] or 0
    levels = max(1, math.ceil(math.log2(longest + 1)))

    jumps = [cut_lineage(successors(pages).select("page_id", F.col("succ").alias("to")))]
    for level in range(1, levels):
        prev = jumps[-1]
        doubled = (prev.alias("a").join(prev.alias("b"), F.col("a.to") == F.col("b.page_id"))
                       .select(F.col("a.page_id").alias("page_id"), F.col("b.to").alias("to")))
        # The largest jump is read once, by the first widening step, so it is not written.
        jumps.append(doubled if level == levels - 1 else cut_lineage(doubled))

    reach = (pages.where(F.col("request_token").isNull())
                  .groupBy("run_id").agg(F.min("page_id").alias("page_id"))
                  .select("page_id", F.lit(0).cast("bigint").alias("d")))
    for step, k in enumerate(reversed(range(levels)), start=1):
        moved = (reach.join(jumps[k], "page_id")
                      .select(F.col("to").alias("page_id"), (F.col("d") + F.lit(1 << k)).alias("d")))
        reach = reach.unionByName(moved).groupBy("page_id").agg(F.min("d").alias("d"))
        if step % checkpoint_every == 0:
            reach = cut_lineage(reach)

    placed = pages.join(reach.select("page_id", (F.col("d") + 1).alias("position")), "page_id", "left")
    per_run = placed.groupBy("run_id").agg(
        F.count_if(F.col("position").isNull()).alias("_unreached"),
        F.max_by("next_token", "position").alias("_last_token"))
    broken = (F.col("_unreached") > 0) | F.col("_last_token").isNotNull()
    return (placed.join(per_run.select("run_id", broken.alias("broken")), "run_id")
                  .select("page_id", "run_id", F.col("position").cast("int").alias("position"), "broken"))


def thread_roots(posts: DataFrame) -> DataFrame:
    """``id, root_id, steps`` of every row of ``posts`` (id, parent) with a parent: the first
    ancestor that has no parent itself, or no row, and the steps to it.

    Each round doubles the distance a post looks ahead, so a thread of a thousand levels
    takes about ten joins. A round that ends no post's search shows that no longer thread
    exists; what is left then runs in loops and is dropped."""
    known = cut_lineage(posts.where(F.col("parent").isNotNull()).select(
        "id", F.col("parent").alias("root_id"), F.lit(1).cast("bigint").alias("steps"), F.lit(False).alias("ended")))
    ended = 0
    while True:
        ahead = known.select(F.col("id").alias("root_id"), F.col("root_id").alias("_next"),
                             F.col("steps").alias("_more"), F.col("ended").alias("_ended"))
        moved = known.where(~F.col("ended")).join(ahead, "root_id", "left").select(
            "id", F.coalesce("_next", "root_id").alias("root_id"),
            (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps"),
            F.coalesce("_ended", F.lit(True)).alias("ended"))
        known = cut_lineage(known.where("ended").unionByName(moved))
        before, ended = ended, known.where("ended").count()
        if ended == before:
            return known.where("ended").drop("ended")
