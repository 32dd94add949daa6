"""Which ranges cover a point, for many points and many ranges that may overlap or nest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postyard.operators.common import asof_previous
from postyard.operators.ranking import global_rank
from postyard.session import cut_lineage

LARGEST = 2 ** 63 - 1


def _blocks(first: Column, last: Column, levels: int) -> Column:
    """The places from ``first`` up to but not including ``last`` as few aligned blocks, at
    most two per level. Block ``b`` of level ``k`` holds the places from ``b * 2^k`` up to
    ``(b + 1) * 2^k``."""
    def at(k: Column) -> Column:
        low = -F.floor(-first / F.pow(F.lit(2.0), k)).cast("bigint")
        high = F.floor(last / F.pow(F.lit(2.0), k)).cast("bigint")
        ends = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
        blocks = F.when(low < high, F.filter(ends, lambda b: b.isNotNull())).otherwise(F.array().cast("array<bigint>"))
        return F.transform(blocks, lambda b: F.struct(k.alias("level"), b.alias("block")))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at))


def covering_stretches(ranges: DataFrame) -> DataFrame:
    """``start, covers, top``: from each ``start`` up to the next one, the same ``covers``
    ranges hold every point, and ``top`` is the greatest ``value`` among them (NULL when none).

    ``ranges`` has ``first`` and ``last`` (both inside the range) and ``value``. Between two
    neighbouring ends of ranges nothing changes, so there are at most twice as many stretches
    as ranges. Each range marks a few aligned blocks of stretches and each stretch looks up
    the blocks it lies in: both grow with the logarithm, however the ranges nest."""
    ranges = cut_lineage(ranges.where("first <= last").withColumn(
        "after", F.when(F.col("last") < F.lit(LARGEST), F.col("last") + 1)))
    ends = ranges.select(F.explode(F.array("first", "after")).alias("start")).where("start is not null").distinct()
    places = global_rank(ends, ["start"], "place").select("start", (F.col("place") - 1).alias("place"))
    size = ends.count()
    levels = size.bit_length()
    marked = (ranges.join(places.selectExpr("start first", "place low"), "first")
                    .join(places.selectExpr("start after", "place high"), "after", "left")
                    .select("value", F.explode(_blocks(F.col("low"), F.coalesce("high", F.lit(size)), levels)).alias("b"))
                    .groupBy("b.level", "b.block").agg(F.count(F.lit(1)).alias("covers"), F.max("value").alias("top")))
    looked_up = (places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
                       .withColumn("block", F.floor(F.col("place") / F.pow(F.lit(2.0), "level")).cast("bigint")))
    return looked_up.join(marked, ["level", "block"], "left").groupBy("start").agg(
        F.coalesce(F.sum("covers"), F.lit(0)).alias("covers"), F.max("top").alias("top"))


def with_covering_ranges(points: DataFrame, point: str, ranges: DataFrame) -> DataFrame:
    """``points`` with the number of ranges that hold ``point`` (``covers``) and the greatest
    ``value`` among these (``top``)."""
    stretches = covering_stretches(ranges).select("start", F.struct("covers", "top").alias("stretch"))
    found = asof_previous(points, point, stretches, "start", "stretch", "found", inclusive=True)
    return found.select(*points.columns, F.coalesce("found.covers", F.lit(0)).alias("covers"), F.col("found.top").alias("top"))
