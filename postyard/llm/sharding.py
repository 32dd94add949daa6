"""Shards of near-equal size, by longest-processing-time scheduling.

Documents of equal text form a group that stays together. Groups are taken largest first
and each goes to the shard with the least bytes so far, kept in a heap. The schedule runs
over a bounded number of items: every group larger than a small fraction of a shard is an
item of its own, and all smaller groups are bundled by hash into a fixed number of items
of about that fraction. A corpus with fewer bytes than bundles is scheduled group by group.

Null texts count as empty and share the group of empty texts. An empty table gives an
empty result."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.llm.corpus import read_corpus
from postyard.operators.ranking import rank_within
from postyard.session import cut_lineage

SHARDS = 24
ROW_BYTES = 8
# Items a shard's share is cut into. The largest shard ends up at most one item above the
# smallest unless a single group is larger than a shard's share.
ITEMS_PER_SHARD = 1024


def longest_first(items: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """(item, shard) for (item, size) pairs: largest first, to the least-loaded shard."""
    loads = [(0, s) for s in range(shards)]
    placed = []
    for item, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed.append((item, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS, items_per_shard: int = ITEMS_PER_SHARD) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus eight), text_crc32, shard and slot
    (position in the shard, from 0) of every row of ``docs`` (doc_id, text)."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(docs.select("doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("bigint").alias("size"),
                                   F.crc32(text.cast("binary")).alias("text_crc32"),
                                   F.xxhash64(text).alias("text_key")))
    bundles = shards * items_per_shard
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size"))
    # Fewer than `bundles` groups can exceed total / bundles, so this list is bounded.
    large = cut_lineage(groups.where(F.col("size") * bundles > total))
    bundle = F.pmod("text_key", F.lit(bundles))
    small = (rows.join(F.broadcast(large.select("text_key")), "text_key", "left_anti")
                 .groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")))
    alone = [(r.text_key, r.size) for r in large.toLocalIterator()]
    bundled = [(r.bundle, r.size) for r in small.toLocalIterator()]
    numbered = [(i, size) for i, (_, size) in enumerate(alone + bundled)]
    shard_of = dict(longest_first(numbered, shards))

    def table(keys: list[tuple[int, int]], first: int, key: str, shard: str) -> DataFrame:
        return spark.createDataFrame([(k, shard_of[first + i]) for i, (k, _) in enumerate(keys)],
                                     f"{key} bigint, {shard} int")

    placed = (rows.join(F.broadcast(table(alone, 0, "text_key", "own_shard")), "text_key", "left")
                  .withColumn("bundle", bundle)
                  .join(F.broadcast(table(bundled, len(alone), "bundle", "bundle_shard")), "bundle", "left")
                  .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard")))
    return (rank_within(placed, "shard", ["doc_id", "text_crc32"], "place")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes. Shards are not keyed: adding one
    means scheduling anew, so ``grown_shard`` is null."""
    placed = assign_shards(read_corpus(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
