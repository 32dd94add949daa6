"""Near-duplicate vectors: spherical k-means cells and blocked cosine products.

Equal vectors are one node with a count. Cell centres are fitted on a bounded sample and
every vector belongs to the cell of its nearest centre. If two vectors of cosine c lie on
different sides of the plane between two centres, neither is farther than sqrt(1 - c^2)
from it. A vector that near to the plane visits the other cell too, since it may have links
there. Of two cells, only one is visited by the other's vectors, and the links found count
for both sides. No link is missed, whatever the centres.

In many dimensions most vectors are that near to most planes, so the exact search compares
nearly all cells. Linked vectors, however, seldom differ straight across a plane. A smaller
``reach`` visits only cells that are likely to hold links: half the distance finds over nine
links in ten among vectors of 64 dimensions. ``link_recall`` measures it on any table.

A cell's own vectors and all that visit it are cut into blocks, and each pair of blocks is
one group that multiplies two bounded matrices. From each product only counts leave the task, and one link for each vector to a
representative of its group, never all pairs.

Vectors are compared with those of the same length. Null, zero and non-finite vectors are
linked with nothing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.llm.corpus import read_corpus
from postyard.operators.components import connected_components
from postyard.session import cut_lineage

MIN_COSINE = 0.9
# Vectors, in expectation, that the centres are fitted on.
SAMPLE_VECTORS = 20_000
# A vector is sent once for each cell it visits, and a cell's own vectors once for each block of
# visitors. So few large cells, most of which fit into one block, move the least.
CELL_VECTORS = 4_500
MAX_CELLS = 2_048
BLOCK_RESIDENTS, BLOCK_MEMBERS = 5_500, 9_000
_ROWS_AT_ONCE = 256


def unit_rows(vectors: list) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of tiny and huge values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_centres(sample: np.ndarray, cells: int, steps: int = 8) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors."""
    centres = sample[np.random.default_rng(0).choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(steps):
        home = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _visited(rows: np.ndarray, centres: np.ndarray, reach: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each unit row its home cell and the cells to compare it in: its home, and those
    less than ``reach`` away that receive the visits between the two."""
    cell = np.arange(len(centres))
    between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    for start in range(0, len(rows), _ROWS_AT_ONCE):
        near = rows[start:start + _ROWS_AT_ONCE] @ centres.T
        for home, products in zip(near.argmax(axis=1), near):
            receives = np.where((cell + home) % 2 == 0, cell <= home, cell > home)
            yield int(home), np.flatnonzero(receives & (products[home] - products <= reach * between[home] + 1e-6))


def _blocks(nodes: DataFrame, width: int, total: int, kind: str, cosine: float, reach: float) -> DataFrame:
    """The ``total`` vectors of ``nodes``, all of one length, once for each pair of blocks (cell, i, j)
    that they are compared in."""
    spark = nodes.sparkSession
    share = min(1.0, SAMPLE_VECTORS / total)
    sample = nodes.where(F.pmod("node", F.lit(1_000_000)) < max(1, int(share * 1_000_000))).select("vector").toPandas()
    fitted = unit_rows(list(sample["vector"])) if len(sample) else np.eye(1, width)
    centres = spherical_centres(fitted, min(MAX_CELLS, -(-total // CELL_VECTORS)))
    distance = reach * (1 - max(cosine, 0.0) ** 2) ** 0.5

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = list(_visited(unit_rows(list(batch["vector"])), centres, distance))
            yield batch.assign(home=[h for h, _ in cells], cells=[c for _, c in cells])

    placed = cut_lineage(nodes.mapInPandas(
        place, f"node bigint, vector {kind}, copies bigint, home int, cells array<int>"))
    members = placed.select("node", "vector", "copies", "home", F.explode("cells").alias("cell"))
    at_home = F.col("home") == F.col("cell")
    sizes = members.groupBy("cell").agg(F.count_if(at_home), F.count(F.lit(1))).collect()  # at most MAX_CELLS rows
    blocks = spark.createDataFrame([(cell, max(1, -(-own // BLOCK_RESIDENTS)), -(-every // BLOCK_MEMBERS))
                                    for cell, own, every in sizes], "cell int, across int, down int")
    part = lambda seed, count: F.pmod(F.xxhash64("node", F.lit(seed)), F.col(count)).cast("int")
    up_to = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    place_of = lambda resident, i, j: F.struct(F.lit(resident).alias("resident"), i.alias("i"), j.alias("j"))
    places = F.concat(F.transform(up_to("down"), lambda j: place_of(True, part(7, "across"), j)),
                      F.transform(up_to("across"), lambda i: place_of(False, i, part(8, "down"))))
    return (members.join(F.broadcast(blocks), "cell")
                   .withColumn("at", F.explode(F.filter(places, lambda p: ~p["resident"] | at_home)))
                   .select("cell", "at.*", "node", "vector", "copies", (~at_home).alias("visits")))


def _links(nodes: DataFrame, width: int, total: int, kind: str, cosine: float, reach: float) -> DataFrame:
    """(node, links, linked_to) per block for the ``total`` vectors of ``nodes``, all of one length."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links of a block of a cell's own vectors to a block of all that visit the cell."""
        own, other = group[group["resident"]], group[~group["resident"]]
        node, at = np.unique(np.concatenate([own["node"], other["node"]]).astype(np.int64), return_inverse=True)
        own_at, other_at = at[:len(own)], at[len(own):]
        links, top = np.zeros(len(node), np.int64), np.arange(len(node))

        def root(i: int) -> int:
            while top[i] != i:
                top[i] = top[top[i]]
                i = top[i]
            return i

        if len(own) and len(other):
            rows, own_copies = unit_rows(list(own["vector"])), own["copies"].to_numpy()
            vectors, copies, visits = list(other["vector"]), other["copies"].to_numpy(), other["visits"].to_numpy()
            for start in range(0, len(other), _ROWS_AT_ONCE):
                linked = unit_rows(vectors[start:start + _ROWS_AT_ONCE]) @ rows.T >= cosine
                for i in np.flatnonzero(linked.any(axis=1)):
                    here, found = other_at[start + i], np.flatnonzero(linked[i])
                    found = found[own_at[found] != here]
                    links[own_at[found]] += copies[start + i]
                    if visits[start + i]:
                        links[here] += own_copies[found].sum()
                    roots = {root(k) for k in {here, *np.unique(top[own_at[found]]).tolist()}}
                    for k in roots:
                        top[k] = min(roots)
        out = pd.DataFrame({"node": node, "links": links, "linked_to": node[[root(i) for i in range(len(node))]]})
        return out[(out["links"] > 0) | (out["node"] != out["linked_to"])]

    return cut_lineage(_blocks(nodes, width, total, kind, cosine, reach).groupBy("cell", "i", "j").applyInPandas(
        compare, "node bigint, links bigint, linked_to bigint"))


def linked_vectors(vectors: DataFrame, cosine: float = MIN_COSINE, reach: float = 1.0) -> DataFrame:
    """vec_id, n_links (other rows of at least ``cosine``) and component_id (smallest
    vec_id that links reach) of every row of ``vectors`` (vec_id, embedding). A ``reach`` below
    1 misses some links and saves most of the work on large tables."""
    # Single precision stays so until vectors are multiplied, which halves what is moved.
    kind = vectors.schema["embedding"].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    numbers = F.col("embedding").cast(kind)
    usable = (F.size(numbers) > 0) & F.exists(numbers, lambda x: x != 0) & F.forall(
        numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = cut_lineage(vectors.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), numbers).alias("vector"))
                              .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))))
    nodes = cut_lineage(rows.where("vector is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies")))
    lengths = nodes.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("total")).orderBy("width").collect()
    alone = rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not lengths:
        return alone

    found = reduce(DataFrame.unionByName, [
        _links(nodes.where(F.size("vector") == n.width), n.width, n.total, kind, cosine, reach) for n in lengths])
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("node != linked_to").selectExpr("node a", "linked_to b"))
    described = nodes.select("node", "copies").join(counted, "node", "left").join(joined, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    linked = rows.select("vec_id", "node").join(described, "node", "left")
    names = linked.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return linked.join(names, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def link_recall(vectors: DataFrame, found: DataFrame, cosine: float = MIN_COSINE, every: int = 100) -> float:
    """Share of all links that ``found`` (a result of ``linked_vectors``) counts, for the vectors
    whose vec_id is divisible by ``every``, each compared with all rows in blocks. The vectors
    must have one length and be usable."""
    asked = vectors.where(F.col("vec_id") % every == 0).select("vec_id", "embedding")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(-(-asked.count() // BLOCK_RESIDENTS) or 1)).cast("int"))
    totals = []
    for (block,) in asked.select("block").distinct().collect():
        queries = asked.where(F.col("block") == block).toPandas()  # about BLOCK_RESIDENTS rows
        rows, names = unit_rows(list(queries["embedding"])), queries["vec_id"].to_numpy()

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                near = unit_rows(list(batch["embedding"])) @ rows.T >= cosine
                near &= batch["vec_id"].to_numpy()[:, None] != names
                yield pd.DataFrame({"n": [int(near.sum())]})

        totals.append(vectors.select("vec_id", "embedding").mapInPandas(count, "n long").agg(F.sum("n")).first()[0] or 0)
    counted = found.where(F.col("vec_id") % every == 0).agg(F.sum("n_links")).first()[0] or 0
    return counted / sum(totals) if sum(totals) else 1.0


def embedding_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-duplicate class of every embedding; one vector of each class is kept."""
    return linked_vectors(read_corpus(spark, base_dir, "embeddings")).withColumn(
        "kept", F.expr("vec_id <=> component_id"))
