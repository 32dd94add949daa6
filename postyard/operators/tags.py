"""Addresses + fetched explorer pages -> public name tags, and id-range table changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postyard.functions.html import has_page, label_text, name_tag
from postyard.operators.common import pick_per_key


def latest_pages(pages: DataFrame) -> DataFrame:
    """One page per address: the latest fetch (rows equal in address and time are copies)."""
    return pick_per_key(pages.where(F.col("address").isNotNull()), ["address"], ["fetched_at"])


def address_range(addresses: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Addresses with ``lo <= id <= hi``; a missing bound is open. The predicate reaches
    the Parquet scan, so only row groups overlapping the range are read."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("id") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("id") <= F.lit(hi))
    return addresses.where(cond).select("id", "address")


def attach_pages(addresses: DataFrame, pages: DataFrame) -> DataFrame:
    """Each address with its latest page's time and html (NULL when it has none)."""
    latest = latest_pages(pages).select("address", "fetched_at", "html")
    return addresses.join(latest, "address", "left").select("id", "address", "fetched_at", "html")


def page_tags(pages: DataFrame) -> DataFrame:
    """Tag of every page row: ``none`` when it has no label, NULL for an empty page."""
    return pages.select("address", "fetched_at", name_tag(F.col("html")).alias("name_tag"))


def address_tags(addresses: DataFrame, pages: DataFrame) -> DataFrame:
    """Fresh tag of every address from its latest page: ``id, address, html_present,
    label, name_tag``. Pages are parsed where they are read, so only their labels are
    shuffled to find the latest of each address."""
    parsed = latest_pages(pages.select("address", "fetched_at", has_page(F.col("html")).alias("html_present"),
                                       label_text(F.col("html")).alias("label"))).drop("fetched_at")
    joined = addresses.join(parsed, "address", "left")
    present = F.coalesce(F.col("html_present"), F.lit(False))
    return joined.select("id", "address", present.alias("html_present"), "label",
                         F.when(present, F.coalesce(F.col("label"), F.lit("none"))).alias("name_tag"))


def range_delete(table: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows whose id lies outside ``lo..hi``; repeated rows kept. A NULL id is kept."""
    inside = F.coalesce(F.col("id").between(F.lit(lo), F.lit(hi)), F.lit(False))
    return table.where(~inside)


def range_replace(table: DataFrame, fresh: DataFrame, lo: int, hi: int) -> DataFrame:
    """Delete ``lo..hi`` and add the refreshed rows of that range."""
    return range_delete(table, lo, hi).unionByName(fresh.select(*table.columns))


def tag_coverage(address_tagged: DataFrame) -> DataFrame:
    outcome = (F.when(~F.col("html_present"), "no_page")
                .when(F.col("label").isNull(), "untagged").otherwise("tagged"))
    return address_tagged.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("addresses"))


def addresses_by_tag(address_tagged: DataFrame) -> DataFrame:
    return (address_tagged.where(F.col("label").isNotNull())
                          .groupBy(F.col("label").alias("name_tag"))
                          .agg(F.count(F.lit(1)).alias("addresses"), F.min("id").alias("first_id")))
