"""Queries over addresses, fetched explorer pages and stored name tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.functions import json as J
from postyard.operators import tags as T
from postyard.operators.ranges import with_covering_ranges
from postyard.operators.runs import TAGS_JOB_TYPE
from postyard.plans import sqlparts as S
from postyard.session import output_root
from postyard.sinks.files import write_and_read
from postyard.sources.tables import read_table


def _bounds(df: DataFrame, lo: int | None, hi: int | None) -> tuple[int | None, int | None]:
    """Default range: the smallest and largest id present (one aggregate row)."""
    if lo is None or hi is None:
        row = df.agg(F.min("id"), F.max("id")).first()
        lo = row[0] if lo is None else lo
        hi = row[1] if hi is None else hi
    return lo, hi


def address_range_scan(spark: SparkSession, base: str, lo: int | None = None,
                       hi: int | None = None) -> DataFrame:
    addresses = read_table(spark, base, "addresses")
    lo, hi = _bounds(addresses, lo, hi)
    return T.address_range(addresses, lo, hi)


ADDRESS_RANGE_SCAN_SQL = "SELECT id, address FROM addresses WHERE id IS NOT NULL"


def attach_pages(spark: SparkSession, base: str) -> DataFrame:
    return T.attach_pages(read_table(spark, base, "addresses"),
                          read_table(spark, base, "address_pages").select("address", "fetched_at", "html"))


ATTACH_PAGES_SQL = """WITH latest AS (SELECT address, fetched_at, html FROM address_pages WHERE address IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC) = 1)
SELECT a.id, a.address, l.fetched_at, l.html FROM addresses a LEFT JOIN latest l USING (address)"""


def extract_name_tags(spark: SparkSession, base: str) -> DataFrame:
    """Public name tag of every fetched page."""
    pages = read_table(spark, base, "address_pages").select("address", "fetched_at", "html")
    return T.page_tags(pages)


def range_delete(spark: SparkSession, base: str, lo: int | None = None,
                 hi: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Stored tags outside ``lo..hi`` (default: the whole id range, leaving none),
    written to a new version of ``<out>/name_tags_outside_range``, apart from the
    table that refreshes maintain."""
    tags = read_table(spark, base, "name_tags")
    lo, hi = _bounds(tags, lo, hi)
    kept = tags if lo is None else T.range_delete(tags, lo, hi)
    return write_and_read(kept, f"{(out_dir or output_root(spark)).rstrip('/')}/name_tags_outside_range")


RANGE_DELETE_SQL = """SELECT id, address, name_tag FROM name_tags
WHERE NOT coalesce(id BETWEEN (SELECT min(id) FROM name_tags) AND (SELECT max(id) FROM name_tags), false)"""


def _address_tags(spark: SparkSession, base: str) -> DataFrame:
    return T.address_tags(read_table(spark, base, "addresses"),
                          read_table(spark, base, "address_pages").select("address", "fetched_at", "html"))


def tag_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    return T.tag_coverage(_address_tags(spark, base))


def addresses_by_tag(spark: SparkSession, base: str) -> DataFrame:
    return T.addresses_by_tag(_address_tags(spark, base))


def tag_changes(spark: SparkSession, base: str) -> DataFrame:
    """Ids whose stored tag differs from the freshly extracted one."""
    fresh = _address_tags(spark, base).select("id", F.col("address").alias("_new_address"),
                                              F.col("name_tag").alias("new_tag"))
    old = (read_table(spark, base, "name_tags")
           .groupBy("id").agg(F.first("name_tag").alias("old_tag"),
                              F.first("address", ignorenulls=True).alias("_old_address")))
    both = fresh.join(old, "id", "full_outer")
    differ = ~F.col("old_tag").eqNullSafe(F.col("new_tag"))
    change = (F.when(F.col("old_tag").isNull(), "added")
               .when(F.col("new_tag").isNull(), "removed").otherwise("changed"))
    return (both.where(differ)
                .select("id", F.coalesce(F.col("_new_address"), F.col("_old_address")).alias("address"),
                        "old_tag", "new_tag", change.alias("change")))


def tag_refresh_coverage(spark: SparkSession, base: str) -> DataFrame:
    """For each registered address: how many successful name tag runs had its id in their
    ``start``-``end`` range, and which of them was updated last."""
    details = J.parse(F.col("details"))
    done = read_table(spark, base, "jobs").where((F.col("type") == TAGS_JOB_TYPE) & (F.col("status") == "success"))
    ends = done.select("id", "updated_at", J.json_whole(details, "start").alias("start"), J.json_whole(details, "end").alias("end"))
    smallest, largest = F.lit(-2 ** 63), F.lit(2 ** 63 - 1)  # ids lie between these
    ranges = ends.where((F.col("start") <= largest) & (F.col("end") >= smallest)).select(
        F.greatest("start", smallest).cast("bigint").alias("first"), F.least("end", largest).cast("bigint").alias("last"),
        F.struct("updated_at", "id").alias("value"))
    found = with_covering_ranges(read_table(spark, base, "addresses"), "id", ranges)
    return found.select("id", "address", F.col("covers").alias("runs"), F.col("top.id").alias("last_run_id"),
                        F.col("top.updated_at").alias("refreshed_at"))


TAG_REFRESH_COVERAGE_SQL = f"""
WITH runs AS (SELECT id AS run, updated_at, {S.json_int('details', 'start')} AS first, {S.json_int('details', 'end')} AS last
  FROM jobs WHERE type = 'getTags' AND status = 'success')
SELECT a.id, any_value(a.address) AS address, count(run) AS runs,
  arg_max(run, (updated_at, run)) AS last_run_id, max(updated_at) AS refreshed_at
FROM addresses a LEFT JOIN runs ON a.id BETWEEN first AND last GROUP BY a.id
"""
