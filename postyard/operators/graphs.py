"""Measures of accounts in a graph of links between them, found by repeated rounds of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postyard.operators.common import dealt_by_key
from postyard.session import cut_lineage

# Rounds between two looks at how much still changes. Each look writes the current values.
ROUNDS_PER_LOOK = 4


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 2e-4) -> DataFrame:
    """``account, repliers, influence`` of every account in ``links`` (replier, author; distinct).

    An account's influence is ``1 - damping`` plus ``damping`` times what its repliers pass on:
    each shares its own influence equally among the accounts it replied to. Values are within
    ``tolerance`` of the exact solution, relative to it.

    Only accounts that reply and are replied to can depend on each other, so the rounds run on
    the links between these. What all other repliers pass on is fixed and added up once. When a
    round changes no value by more than ``tolerance`` times its fixed part, the exact values are
    that close, since they are what the fixed parts alone add up to over all rounds."""
    least = 1 - damping
    shares = links.groupBy("replier").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    links = cut_lineage(links.join(dealt_by_key(shares, True), "replier"))
    repliers, authors = links.select("replier").distinct(), links.select("author").distinct()
    both = dealt_by_key(cut_lineage(authors.join(dealt_by_key(repliers, True), F.col("author") == F.col("replier"), "left_semi")
                                           .withColumnRenamed("author", "account")), True)
    received = (links.join(both, F.col("replier") == F.col("account"), "left_anti")
                     .groupBy(F.col("author").alias("account")).agg((F.sum("share") * least).alias("received")))
    state = cut_lineage(both.join(received, "account", "left").select(
        "account", (F.coalesce("received", F.lit(0.0)) + least).alias("fixed")).withColumn("value", F.col("fixed")))
    inner = cut_lineage(links.join(both, F.col("replier") == F.col("account"), "left_semi")
                             .join(both, F.col("author") == F.col("account"), "left_semi"))
    while True:
        for _ in range(ROUNDS_PER_LOOK):
            passed = inner.join(dealt_by_key(state, True), F.col("replier") == F.col("account")).select(
                F.col("author").alias("account"), (F.col("value") * F.col("share")).alias("value"))
            state = passed.unionByName(state.selectExpr("account", "fixed value", "fixed", "value before"), True).groupBy(
                "account").agg(F.sum("value").alias("value"), F.max("fixed").alias("fixed"), F.max("before").alias("before"))
        state = cut_lineage(state)
        change = state.agg(F.max(F.abs(F.col("value") - F.col("before")) / F.col("fixed"))).first()[0]
        if change is None or change <= tolerance:
            break
    values = state.select("account", "value")
    reached = (links.join(dealt_by_key(values, True), F.col("replier") == F.col("account"), "left")
                    .groupBy(F.col("author").alias("account"))
                    .agg(F.count(F.lit(1)).alias("repliers"), F.sum(F.coalesce("value", F.lit(least)) * F.col("share")).alias("sum")))
    others = repliers.select(F.col("replier").alias("account"), F.lit(0).cast("bigint").alias("repliers"), F.lit(0.0).alias("sum"))
    return reached.unionByName(others).groupBy("account").agg(
        F.sum("repliers").alias("repliers"), (F.sum("sum") + least).alias("influence"))


def core_numbers(links: DataFrame) -> DataFrame:
    """``account, core`` of every account in ``links`` (a, b; undirected, distinct, a != b): the
    largest k such that some group holds it in which each member has k links to others.

    Every account starts from its number of links. In each round it takes the largest k for
    which k of its neighbours stand at k or more, which never falls below its core number and
    ends there. Neighbours are counted per value before they meet in one task, so an account
    with very many of them is no heavier than one with few."""
    both = cut_lineage(links.select("a", "b").unionByName(links.selectExpr("b a", "a b")))
    state = cut_lineage(both.groupBy(F.col("a").alias("account")).agg(F.count(F.lit(1)).alias("core")))
    total = state.agg(F.sum("core")).first()[0]
    while total:
        for _ in range(ROUNDS_PER_LOOK):
            state = _next_cores(both, state)
        state = cut_lineage(state)
        before, total = total, state.agg(F.sum("core")).first()[0]
        if total == before:
            break
    return state.select("account", F.col("core").cast("int").alias("core"))


def _next_cores(both: DataFrame, state: DataFrame) -> DataFrame:
    own = state.selectExpr("account a", "core own")
    counted = (both.join(dealt_by_key(state.selectExpr("account b", "core"), True), "b").join(dealt_by_key(own, True), "a")
                   .groupBy("a", F.least("core", "own").alias("core")).agg(F.count(F.lit(1)).alias("n")))
    above: Column = F.sum("n").over(Window.partitionBy("a").orderBy(F.col("core").desc()))
    return counted.select("a", F.least("core", above).alias("core")).groupBy(F.col("a").alias("account")).agg(
        F.max("core").alias("core"))
