"""Global ranks without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task. Here the
rows are range-partitioned on the order, numbered inside each partition, and each
partition's offset comes from a table with one row per partition (bounded by the
partition count, so it is safe to broadcast)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postyard.session import cut_lineage


def global_rank(df: DataFrame, order: list[str], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... following ``order`` (ascending, NULLs first), computed
    with one range shuffle. Ties are broken arbitrarily but consistently."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order)
                 .sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mono", F.monotonically_increasing_id()))
    # Sampling for range bounds and the generated ids must be seen once by both uses
    # below, so the numbered rows are materialised in the shared checkpoint folder.
    ordered = cut_lineage(ordered)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mono").alias("_first"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = ordered.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
    return ranked.withColumn(out, F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1) \
                 .drop("_pid", "_mono", "_first", "_offset")


def rank_within(df: DataFrame, group: str, order: str | list[str], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... inside each ``group`` following ``order`` (one column
    or several, ascending, NULLs first),
    without a window per group: rows get one global rank over (group, order), and each
    group's first global rank comes from an aggregate with one row per group. A group
    holding most of the rows is spread over as many tasks as its key range covers.
    NULL groups are ranked as one group."""
    order = [order] if isinstance(order, str) else list(order)
    ranked = global_rank(df, [group, *order], "_global", partitions)
    starts = ranked.groupBy(group).agg(F.min("_global").alias("_start")).withColumnRenamed(group, "_group")
    joined = ranked.join(starts, ranked[group].eqNullSafe(starts["_group"]))
    return joined.withColumn(out, F.col("_global") - F.col("_start") + 1).drop("_group", "_global", "_start")


def greatest_before(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``, the greatest ``value`` of all rows before this one in ``order`` (NULL when
    there is none). As in ``global_rank``, each task looks at its own range of rows, and what
    it inherits comes from a table with one row per task."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    earlier = Window.unboundedPreceding, -1
    tops = placed.groupBy("_pid").agg(F.max(value).alias("_top")).select(
        "_pid", F.max("_top").over(Window.orderBy("_pid").rowsBetween(*earlier)).alias("_inherited"))
    within = F.max(value).over(Window.partitionBy("_pid").orderBy(*order).rowsBetween(*earlier))
    return (placed.withColumn(out, within).join(F.broadcast(tops), "_pid")
                  .withColumn(out, F.greatest(out, "_inherited")).drop("_pid", "_inherited"))


def running_total(df: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over the rows of the same ``group`` (NULL is one) up to
    this one in ``order``. Each task adds up its own range of rows, so a group that holds most
    of them is shared by many; what a range inherits comes from a row per task and group."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(df.repartitionByRange(n, group, order).withColumn("_pid", F.spark_partition_id()))
    earlier = Window.partitionBy("_group").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_pid", F.col(group).alias("_group")).agg(F.sum(value).alias("_sum")).select(
        F.col("_pid").alias("_part"), "_group", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_inherited"))
    within = F.sum(value).over(Window.partitionBy("_pid", group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return (placed.withColumn(out, within)
                  .join(sums, (F.col("_pid") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
                  .withColumn(out, F.col(out) + F.col("_inherited")).drop("_pid", "_part", "_group", "_inherited"))
