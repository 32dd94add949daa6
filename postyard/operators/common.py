"""Small reusable DataFrame patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: list[str], order: list[str], latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (``latest``) or smallest ``order``
    tuple, compared column by column.

    Written as an aggregation (``max_by``/``min_by`` over a struct of the row), so
    Spark reduces the copies of a key inside each task before the shuffle: a key whose
    copies make up a large share of the table sends one row per task, not all of them
    to one task, as a window would."""
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    row = F.struct(*[F.col(c) for c in rest])
    rank = F.struct(*[F.col(c) for c in order])
    pick = F.max_by(row, rank) if latest else F.min_by(row, rank)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]) \
             .select(*df.columns)


def latest_copy(df: DataFrame, key: str = "id") -> DataFrame:
    """Of rows sharing ``key``, keep the one fetched last (then on the greatest page)."""
    return pick_per_key(df, [key], ["fetched_at", "page_id"], latest=True)


def dealt_by_key(df: DataFrame, distinct: bool = False) -> DataFrame:
    """``df``, marked so that a join deals out both sides by key. Spark judges a side by its
    size before ``explode`` or by its packed files, and may else collect a large one on the
    driver and send it to every task. If keys are ``distinct``, a task holds its share of
    ``df`` in memory, which saves sorting both sides."""
    return df.hint("shuffle_hash" if distinct else "merge")


def _bucket(key: Column, width: int) -> Column:
    return F.floor(key / F.lit(width)).cast("bigint")


def asof_previous(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                  value: str, out: str, bucket_width: int = 1 << 14, inclusive: bool = False) -> DataFrame:
    """For every ``left`` row, the ``value`` of the ``right`` row with the greatest key
    strictly below the left key, or at most equal to it if ``inclusive`` (NULL if none);
    right rows with NULL value are skipped.

    Exact and distributed: keys are cut into buckets of ``bucket_width``. Inside a
    bucket a window carries the last value forward; what a bucket inherits from earlier
    buckets comes from a summary with one row per non-empty bucket (at most the key
    range over the width), so no pair of rows is ever enumerated. When the keys of each
    side are distinct (run ids, job ids), a window partition holds at most twice the
    bucket width in rows, however skewed the keys are."""
    r = (right.where(F.col(value).isNotNull())
              .select(F.col(right_key).alias("_k"), F.col(value).alias("_v")))
    l = left.withColumn("_k", F.col(left_key))

    summary = (r.groupBy(_bucket(F.col("_k"), bucket_width).alias("_b"))
                .agg(F.max_by("_v", "_k").alias("_last"))
                .unionByName(l.select(_bucket(F.col("_k"), bucket_width).alias("_b"))
                              .distinct().withColumn("_last", F.lit(None).cast(r.schema["_v"].dataType)))
                .groupBy("_b").agg(F.first("_last", ignorenulls=True).alias("_last")))
    carry = (summary.withColumn("_carry", F.last("_last", ignorenulls=True).over(
                 Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
                    .select("_b", "_carry"))

    # Left rows sort before right rows with an equal key (behind them if inclusive), so the
    # frame ending just before a left row holds the right rows that count.
    side = 2 if inclusive else 0
    events = (l.withColumn("_side", F.lit(side))
               .unionByName(r.withColumn("_side", F.lit(1)), allowMissingColumns=True)
               .withColumn("_b", _bucket(F.col("_k"), bucket_width)))
    w = (Window.partitionBy("_b").orderBy("_k", "_side")
               .rowsBetween(Window.unboundedPreceding, -1))
    within = (events.withColumn("_prev", F.last("_v", ignorenulls=True).over(w))
                    .where(F.col("_side") == side))
    # The carry table has one row per non-empty bucket; it is left to AQE, which
    # broadcasts it once it has measured it as small.
    joined = within.join(carry, "_b", "left")
    return (joined.withColumn(out, F.coalesce(F.col("_prev"), F.col("_carry")))
                  .drop("_k", "_side", "_b", "_v", "_prev", "_carry"))
