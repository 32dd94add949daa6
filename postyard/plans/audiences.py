"""How many authors two search terms share over any span of days, from stored summaries.

Distinct authors cannot be added up over days, but sketches of them can be merged. One small
sketch per term and day is stored once; every later question reads only these."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.functions.text import SEARCH_TERMS, matched_terms
from postyard.functions.times import parse_iso_utc
from postyard.operators.posts import distinct_posts
from postyard.session import output_root
from postyard.sinks import files
from postyard.sources.tables import read_table

# Base-2 logarithm of a sketch's size. At 14, estimates are within 1% of the exact number about
# two times in three, and a sketch takes at most 16 KB.
SKETCH_SIZE = 14


def daily_audiences(spark: SparkSession, base: str) -> DataFrame:
    """``term, day, authors``: a sketch of the distinct authors who mentioned the term that day."""
    posts = distinct_posts(read_table(spark, base, "raw_posts").select(
        "id", "page_id", "fetched_at", "author_id", F.to_date(parse_iso_utc(F.col("created_at"))).alias("day"),
        matched_terms(F.col("text")).alias("terms")))
    return posts.where("day is not null").select(F.explode("terms").alias("term"), "day", "author_id").groupBy(
        "term", "day").agg(F.hll_sketch_agg("author_id", SKETCH_SIZE).alias("authors"))


def audience_overlap(audiences: DataFrame, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """Estimated authors of either and of both terms of every pair, from ``first_day`` to
    ``last_day`` (both included; default: all days)."""
    if first_day:
        audiences = audiences.where(F.col("day") >= F.lit(first_day))
    if last_day:
        audiences = audiences.where(F.col("day") <= F.lit(last_day))
    merged = audiences.groupBy("term").agg(F.hll_union_agg("authors").alias("authors"))
    terms = audiences.sparkSession.createDataFrame(list(enumerate(SEARCH_TERMS)), "place int, term string")
    terms = terms.join(merged, "term", "left")
    a, b = (terms.select(*[F.col(c).alias(f"{c}_{side}") for c in terms.columns]) for side in "ab")
    sizes = [F.coalesce(F.hll_sketch_estimate(c), F.lit(0)) for c in ("authors_a", "authors_b")]
    either = F.coalesce(F.hll_sketch_estimate(F.hll_union("authors_a", "authors_b")), F.greatest(*sizes)).cast("double")
    pairs = a.join(F.broadcast(b), F.col("place_a") < F.col("place_b"))
    return pairs.select("term_a", "term_b", either.alias("either_estimate"),
                        F.greatest(sizes[0] + sizes[1] - either, F.lit(0.0)).alias("shared_estimate"))


def term_audience_overlap(spark: SparkSession, base: str, first_day: date | None = None, last_day: date | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Store the daily audiences as a new version of ``<out>/term_audiences`` and answer from
    them. To ask again later, read that table and call ``audience_overlap``."""
    stored = files.write_and_read(daily_audiences(spark, base), f"{(out_dir or output_root(spark)).rstrip('/')}/term_audiences")
    return audience_overlap(stored, first_day, last_day)
