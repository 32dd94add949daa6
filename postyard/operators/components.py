"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postyard.session import cut_lineage


def _towards_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """For each node, hang its neighbours (only the larger ones, or all) on the smallest
    node among itself and its neighbours. ``pairs`` has (node, other)."""
    smallest = (pairs.groupBy("node").agg(F.min("other").alias("least"))
                     .select("node", F.least("node", "least").alias("least")))
    hung = pairs.join(smallest, "node")
    if larger_only:
        return hung.where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    return (hung.select(F.explode(F.array("node", "other")).alias("high"), F.col("least").alias("low")))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every larger node has one edge and no smaller node is the larger one of another."""
    ends = edges.selectExpr("high node", "1 up", "0 down").unionByName(edges.selectExpr("low node", "0 up", "1 down"))
    return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles")).where("roles > 1").count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), numbers or texts; the component is
    its smallest node. Alternates two steps that hang neighbours on ever smaller nodes
    until every component is a star, which takes about log2 of its diameter rounds. No
    neighbourhood is gathered in one task: minima are aggregated and joined back."""
    stars = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("high"),
                                                     F.least("a", "b").alias("low")).distinct())
    for _ in range(max_rounds):
        if _all_stars(stars):
            break
        both = stars.selectExpr("high node", "low other").unionByName(stars.selectExpr("low node", "high other"))
        wide = _towards_smallest(both, larger_only=True).distinct()
        stars = cut_lineage(_towards_smallest(wide.selectExpr("high node", "low other"), larger_only=False)
                            .where("high != low").distinct())
    else:
        raise RuntimeError(f"components are still not stars after {max_rounds} rounds")
    return stars.selectExpr("high node", "low component").unionByName(
        stars.selectExpr("low node", "low component").distinct())
