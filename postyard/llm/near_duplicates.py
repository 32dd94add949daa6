"""Near-duplicate documents by MinHash.

A document is its set of distinct four-word runs (shingles). Documents of equal sets are
one node. Each node gets a one-permutation MinHash signature: the smallest hash in each of
128 ranges, with empty ranges filled from others by optimal densification. Signatures are
cut into 32 bands of four; nodes that share a band form a bucket, and two sets of
similarity 0.8 share none with a chance below one in ten million.

A bucket gives star-shaped candidate pairs only: its members against one centre. Each
candidate is confirmed on the full shingle sets. Members that were not linked to their
centre can still be linked to each other, so buckets whose members lie in more than one
component are run again with other centres. What is still apart in a bucket after that is
compared in full, block by block, so that no link within a bucket is missed.

Empty and null texts have no shingles and are linked with nothing. Repeated rows share a
node. A null id never names a component unless all its members have null ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.llm.corpus import id_columns, ids_in, read_corpus, slices
from postyard.llm.shingles import mixed, shingle_set
from postyard.operators.components import connected_components
from postyard.session import cut_lineage

SHINGLE_WORDS = 4
MIN_SIMILARITY = 80  # percent
BANDS, ROWS = 32, 4
ROUNDS = 2
# What one side of a full comparison holds, on average at most.
BLOCK_NODES, BLOCK_SHINGLES = 1_000, 500_000


def signature(shingles: np.ndarray, slots: int = BANDS * ROWS) -> np.ndarray:
    """Smallest hash in each of ``slots`` equal ranges (a power of two) of a sorted,
    non-empty set. An empty range takes the value of a range drawn by a fixed random
    sequence of its own, the same for all sets, which keeps the estimate unbiased."""
    shift = np.uint64(64 - slots.bit_length() + 1)
    places = (shingles >> shift).astype(np.int64)
    first = np.searchsorted(places, np.arange(slots))
    filled = np.zeros(slots, bool)
    filled[places] = True
    values = shingles[np.minimum(first, len(shingles) - 1)]
    source = np.arange(slots)
    empty, draw = np.flatnonzero(~filled), 0
    while len(empty):
        draw += 1
        drawn = (mixed(empty.astype(np.uint64) + np.uint64(draw << 20)) >> shift).astype(np.int64)
        source[empty] = drawn
        empty = empty[~filled[drawn]]
    return values[source]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the signature."""
    rows = signature(shingles).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.view(np.int64)


def _described(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_key, n_shingles, node (a hash of the set) and its bands per document."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches):
            sets = [shingle_set(t, words) for t in rows["text"]]
            yield pd.DataFrame({
                "doc_id": ids_in(rows), "text_key": rows["text_key"].array,
                "n_shingles": [len(s) for s in sets],
                "node": pd.array([int(mixed(s.sum(keepdims=True)).view(np.int64)[0]) if len(s) else None
                                  for s in sets], "Int64"),
                "bands": [band_keys(s) if len(s) else [] for s in sets]})

    return docs.select(*id_columns(), "text", F.xxhash64("text").alias("text_key")).mapInPandas(
        describe, "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, bands array<bigint>")


def _sets_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, shingles) for the ``wanted`` (node, text_key), read from the texts again."""

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"],
                                "shingles": [shingle_set(t, words).view(np.int64) for t in batch["text"]]})

    texts = docs.select("text", F.xxhash64("text").alias("text_key")).join(wanted, "text_key")
    return texts.dropDuplicates(["node"]).select("node", "text").mapInPandas(
        shingle, "node bigint, shingles array<bigint>")


def _links_between(rows: list[np.ndarray], columns: list[np.ndarray], apart: np.ndarray,
                   percent: int) -> Iterator[tuple[int, int]]:
    """(row, column) of all sets of at least ``percent`` similarity where ``apart`` holds."""
    ends = np.cumsum([len(c) for c in columns])
    values, places = np.unique(np.concatenate(columns), return_inverse=True)
    sizes = np.diff(ends, prepend=0)
    for i, row in enumerate(rows):
        if not apart[i].any():
            continue
        at = np.minimum(np.searchsorted(values, row), len(values) - 1)
        held = np.zeros(len(values), np.int64)
        held[at[values[at] == row]] = 1
        common = np.add.reduceat(held[places], ends - sizes)
        for j in np.flatnonzero(apart[i] & (common * 100 >= (len(row) + sizes - common) * percent)):
            yield i, int(j)


def _links_left(bands: DataFrame, component: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components that hold linked members of one bucket. Members of a
    bucket's largest component need no comparison with each other, so only the others are
    compared with all, in pairs of bounded blocks."""
    members = bands.join(component, "node").join(sets.select("node", F.size("shingles").alias("size")), "node")
    parts = members.groupBy("band", "component").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("node")).alias("digest"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("digest2"))
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK_NODES, size / BLOCK_SHINGLES)).cast("int")
    # A bucket of two was settled by its first centre, and equal buckets need one comparison.
    mixed_bands = (parts.groupBy("band").agg(
        F.max(F.struct("n", "size", "component")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"),
        F.bit_xor("digest").alias("digest"), F.bit_xor("digest2").alias("digest2"))
        .where("n > 2 and n > main.n").groupBy("n", "digest", "digest2").agg(
            F.min("band").alias("band"), F.first("main").alias("main"), F.first("size").alias("size"))
        .select("band", F.col("main.component").alias("main"), blocks(F.col("n"), F.col("size")).alias("down"),
                blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("across")))
    part = lambda seed, count: F.pmod(F.xxhash64("node", F.lit(seed)), F.col(count)).cast("int")
    up_to = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    place = lambda row, i, j: F.struct(F.lit(row).alias("row"), i.alias("i"), j.alias("j"))
    places = F.concat(F.transform(up_to("down"), lambda j: place(True, part(7, "across"), j)),
                      F.transform(up_to("across"), lambda i: place(False, i, part(8, "down"))))
    placed = (members.drop("size").join(mixed_bands, "band")
                     .withColumn("at", F.explode(F.filter(places, lambda p: ~p["row"] | (F.col("component") != F.col("main")))))
                     .select("band", "at.*", "node", "component").join(sets, "node"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows, columns = group[group["row"]], group[~group["row"]]
        top = {c: c for c in group["component"]}

        def root(c: int) -> int:
            while top[c] != c:
                top[c] = top[top[c]]
                c = top[c]
            return c

        links = []
        if len(rows) and len(columns):
            apart = rows["component"].to_numpy()[:, None] != columns["component"].to_numpy()
            for i, j in _links_between(list(rows["shingles"]), list(columns["shingles"]), apart, percent):
                link = rows["component"].iat[i], columns["component"].iat[j]
                a, b = map(root, link)
                if a != b:
                    top[a] = b
                    links.append(link)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return placed.groupBy("band", "i", "j").applyInPandas(compare, "a bigint, b bigint")


def _joined_rows(docs: DataFrame, words: int, percent: int, rounds: int) -> DataFrame:
    """doc_id, text_key, n_shingles and component (a node, or null without shingles) of
    every row of ``docs``."""
    described = cut_lineage(_described(docs, words))
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min("text_key").alias("text_key"), F.first("bands").alias("bands"))
    # Bands held by one node only can link nothing.
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    bands = cut_lineage(bands.join(shared, "band"))
    wanted = nodes.select("node", "text_key").join(bands.select("node").distinct(), "node", "left_semi")
    sets = cut_lineage(_sets_of(docs, wanted, words))

    component = bands.select("node", F.col("node").alias("component")).distinct()
    links, tried = None, None

    def renamed(column: str, names: DataFrame) -> DataFrame:
        """``component`` with the component that ``names`` gives for ``column``, if any."""
        names = names.select(F.col("node").alias(column), F.col("component").alias("name"))
        return cut_lineage(component.join(names, column, "left").select(
            "node", F.coalesce("name", "component").alias("component")))

    for number in range(rounds):
        members = bands.join(component, "node")
        # At first all buckets prefer the same centres, which settles groups of copies with
        # few pairs. What is left then gets another centre in each bucket.
        turn = [F.lit(number), F.col("band")] if number else [F.lit(number)]
        centre = members.groupBy("band").agg(
            F.min_by(F.struct("node", "component"), F.xxhash64("node", *turn)).alias("centre"),
            F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
        pairs = (members.join(centre, "band").where("component != centre.component")
                        .select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct())
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        common = F.size(F.array_intersect("a_set", "b_set"))
        checked = cut_lineage(
            pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set")), "a")
                 .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set")), "b")
                 .select("a", "b", (common * 100 >= (F.size("a_set") + F.size("b_set") - common) * percent).alias("linked")))
        tried = checked.select("a", "b") if tried is None else tried.unionByName(checked.select("a", "b"))
        if checked.isEmpty():
            break
        found = checked.where("linked").select("a", "b")
        links = found if links is None else links.unionByName(found)
        if number < rounds - 1:
            # Between rounds it is enough that each node takes the name of one neighbour, the
            # one that most buckets preferred as their centre.
            ends = (links.select(F.explode(F.array("a", "b")).alias("node"), F.array("a", "b").alias("ends"))
                         .select("node", F.explode("ends").alias("other")))
            component = renamed("node", ends.groupBy("node").agg(
                F.min_by("other", F.xxhash64("other", F.lit(0))).alias("component")))
    if links is not None:
        component = renamed("node", connected_components(links))
    left = cut_lineage(_links_left(bands, component, sets, percent))
    if not left.isEmpty():
        component = renamed("component", connected_components(left))

    return described.drop("bands").join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicate_classes(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY,
                           rounds: int = ROUNDS) -> DataFrame:
    """doc_id, text_key, n_shingles and component_id (the smallest doc_id that links of at
    least ``percent`` similarity reach) of every row of ``docs`` (doc_id, text)."""
    rows = _joined_rows(docs, words, percent, rounds)
    names = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "component", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: that of the smallest id, or of
    the smallest text hash where ids repeat or are all null. Texts without words all stay."""
    copies = cut_lineage(_joined_rows(docs, words, percent, ROUNDS).where("component is not null")
                         .groupBy("component", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("copies")))
    chosen = copies.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias("chosen"))
    listed = cut_lineage(copies.join(chosen, "component").select(
        F.col("doc_id").alias("listed_id"), "text_key", "copies",
        F.expr("doc_id <=> chosen.doc_id and text_key = chosen.text_key").alias("kept")).where("copies > 1 or not kept"))

    def matched(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(keys, docs["doc_id"].eqNullSafe(keys["listed_id"])
                         & (F.xxhash64(docs["text"]) == keys["text_key"]), how)

    repeated = listed.where("kept")
    single = matched(listed, "left_anti")
    if repeated.isEmpty():
        return single
    return single.unionByName(matched(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
