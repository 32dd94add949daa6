"""Closest known names of misspelt ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postyard.operators.common import dealt_by_key

# Single-character insertions, deletions and replacements that a suggestion may be away.
MAX_EDITS = 2

# Names up to this length are found by what is left after deletions. Their number grows with
# the square of the length, so longer names are found by their parts.
LONGEST_BY_DELETIONS = 24


def _less_one(text: Column) -> Column:
    """``text`` itself and what is left of it without any one of its characters."""
    return F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _deletion_keys(name: Column) -> Column:
    """Two names within two edits become equal when at most two characters of each go."""
    return F.transform(F.array_distinct(F.flatten(F.transform(_less_one(name), _less_one))), lambda left: F.xxhash64(left))


def _part(name: Column, length: Column, k: int, shift: int = 0) -> Column:
    """A key of the ``k``-th third of a name of ``length``, read ``shift`` characters further on."""
    start, end = F.floor(length * k / 3).cast("int"), F.floor(length * (k + 1) / 3).cast("int")
    return F.xxhash64(length, F.lit(k), F.substring(name, start + F.lit(1 + shift), end - start))


def _part_keys(name: Column) -> Column:
    return F.array(*[_part(name, F.length(name), k) for k in range(3)])


def _shifted_part_keys(name: Column) -> Column:
    """Two edits leave one of three parts as it was, up to two characters from its place."""
    shifts = range(-MAX_EDITS, MAX_EDITS + 1)
    return F.array_distinct(F.array(*[_part(name, F.length(name) + more, k, shift)
                                      for more in shifts for k in range(3) for shift in shifts]))


def closest_names(missing: DataFrame, known: DataFrame) -> DataFrame:
    """``name, suggestion, distance``: for each of ``missing`` all ``known`` names (both one
    column ``name``, distinct, not empty) at the smallest distance, if that is at most two.

    Only names that share a key are compared. Keys stand for whole names but for two
    characters, so even a name with very many neighbours meets few others; a common part can
    bring many very long names together, but account names are short."""
    size = F.length("name")
    known_keys = known.where(size <= LONGEST_BY_DELETIONS + MAX_EDITS).select(
        "name", F.explode(_deletion_keys(F.col("name"))).alias("key")).unionByName(
        known.where(size > LONGEST_BY_DELETIONS - MAX_EDITS).select("name", F.explode(_part_keys(F.col("name"))).alias("key")))
    missing_keys = missing.where(size <= LONGEST_BY_DELETIONS).select(
        "name", F.explode(_deletion_keys(F.col("name"))).alias("key")).unionByName(
        missing.where(size > LONGEST_BY_DELETIONS).select("name", F.explode(_shifted_part_keys(F.col("name"))).alias("key")))
    pairs = dealt_by_key(missing_keys).join(known_keys.withColumnRenamed("name", "suggestion"), "key").select(
        "name", "suggestion", F.levenshtein("name", "suggestion", MAX_EDITS).alias("distance"))
    # With a rank below a fixed bound, Spark drops farther names in each task, before the shuffle.
    place = F.rank().over(Window.partitionBy("name").orderBy("distance"))
    return pairs.where("distance > 0").distinct().withColumn("place", place).where("place = 1").drop("place")
