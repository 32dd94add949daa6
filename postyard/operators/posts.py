"""Landed search results -> clean post rows.

Every transform here is row-local except ``latest_copy`` (one shuffle on the post id),
so cleaning and filtering run in a single stage straight off the Parquet scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postyard.functions.ids import above_cursor, digit_id, is_digit_id
from postyard.functions.json import (compact_json, is_json_object, json_or_empty,
                                     json_strip_non_ascii)
from postyard.functions.text import SEARCH_TERMS, matched_terms, mentions_any_term, strip_non_ascii
from postyard.functions.times import parse_iso_utc
from postyard.operators.common import latest_copy
from postyard.sources.tables import RAW_POSTS

# The fourteen fields of a loaded post, in table order.
POST_COLUMNS = ("id", "author_id", "created_at", "text", "source", "lang", "entities",
                "public_metrics", "attachments", "geo", "withheld", "referenced_tweets",
                "possibly_sensitive", "in_reply_to_user_id")

# Opaque objects of a post, stored as compact JSON text.
OBJECT_COLUMNS = ("entities", "public_metrics", "attachments", "geo", "withheld")

# Reference type that marks a retweet.
RETWEET = "retweeted"


def is_retweet(refs: Column, retweet_type: str = RETWEET) -> Column:
    """True when any referenced post has exactly the retweet type. Written without a
    lambda, so the filter stays inside generated code."""
    return F.coalesce(F.array_contains(refs["type"], F.lit(retweet_type)), F.lit(False))


def references_as_json(refs: Column) -> Column:
    """Each referenced post as compact JSON text, in order; ``[]`` when NULL."""
    as_text = F.transform(refs, lambda r: F.to_json(r, {"ignoreNullFields": "false"}))
    return F.coalesce(as_text, F.array().cast("array<string>"))


def clean_columns(sensitive_default: bool = True) -> dict[str, Column]:
    """Expressions for the fourteen loaded fields, computed from raw columns."""
    return {
        "id": digit_id(F.col("id")),
        "author_id": digit_id(F.col("author_id")),
        "created_at": parse_iso_utc(F.col("created_at")),
        "text": strip_non_ascii(F.col("text")),
        "source": strip_non_ascii(F.col("source")),
        "lang": F.col("lang"),
        "entities": F.coalesce(compact_json(json_strip_non_ascii(F.col("entities"))), F.lit("{}")),
        "public_metrics": json_or_empty(F.col("public_metrics")),
        "attachments": json_or_empty(F.col("attachments")),
        "geo": json_or_empty(F.col("geo")),
        "withheld": json_or_empty(F.col("withheld")),
        "referenced_tweets": references_as_json(F.col("referenced_tweets")),
        "possibly_sensitive": F.coalesce(F.col("possibly_sensitive"), F.lit(sensitive_default)),
        "in_reply_to_user_id": digit_id(F.col("in_reply_to_user_id")),
    }


def add_missing_columns(raw: DataFrame, schema_ddl: str) -> DataFrame:
    """Add, as typed NULLs, any declared column the batch does not carry."""
    from pyspark.sql.types import StructType
    declared = StructType.fromDDL(schema_ddl)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in declared.fields
               if f.name not in raw.columns}
    return raw.withColumns(missing) if missing else raw


def clean_posts(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, cleaned post rows (no filtering): ``keep`` raw columns first, then the
    fourteen post fields."""
    exprs = clean_columns()
    raw = add_missing_columns(raw, RAW_POSTS)
    return raw.select(*[F.col(c) for c in keep], *[exprs[c].alias(c) for c in POST_COLUMNS])


def with_matched_terms(raw: DataFrame, terms: tuple[str, ...] = SEARCH_TERMS) -> DataFrame:
    return raw.withColumn("matched_terms", matched_terms(F.col("text"), terms))


def keyword_filter(raw: DataFrame, terms: tuple[str, ...] = SEARCH_TERMS) -> DataFrame:
    """Rows whose text mentions any term."""
    return raw.where(mentions_any_term(F.col("text"), terms))


def exclude_retweets(raw: DataFrame) -> DataFrame:
    return raw.where(~is_retweet(F.col("referenced_tweets")))


def since_cursor(raw: DataFrame, cursor: int | None) -> DataFrame:
    """Rows with a digit id above ``cursor`` (as numbers); every digit id when None."""
    return raw.where(above_cursor(F.col("id"), cursor))


def load_condition(cursor: int | None, terms: tuple[str, ...] = SEARCH_TERMS,
                   retweet_terms: tuple[str, ...] | None = None) -> Column:
    """True for a row a load may take: digit id above the cursor (any digit id when
    None) and a term mentioned. A mention of one of ``retweet_terms`` (default: all terms)
    does not count in a retweet."""
    others = () if retweet_terms is None else tuple(t for t in terms if t not in retweet_terms)
    wanted = ~is_retweet(F.col("referenced_tweets"))
    if others:
        wanted = wanted | mentions_any_term(F.col("text"), others)
    return above_cursor(F.col("id"), cursor) & mentions_any_term(F.col("text"), terms) & wanted


def select_for_load(raw: DataFrame, cursor: int | None, terms: tuple[str, ...] = SEARCH_TERMS,
                    retweet_terms: tuple[str, ...] | None = None) -> DataFrame:
    """Rows a load takes: the rows meeting ``load_condition``, then one row per id, the
    copy fetched last."""
    return latest_copy(raw.where(load_condition(cursor, terms, retweet_terms)))


ROUTE_QUARANTINE = "quarantine"
ROUTE_LOAD = "load"


def route_for_load(raw: DataFrame, cursor: int | None,
                   retweet_terms: tuple[str, ...] | None = None) -> DataFrame:
    """Raw rows with a ``route``: ``quarantine`` when the id is not digits, ``load``
    when the row meets ``load_condition``; every other row is dropped. One scan of the
    landed table then serves both the set-aside rows and the load."""
    route = (F.when(~is_digit_id(F.col("id")), F.lit(ROUTE_QUARANTINE))
              .when(load_condition(cursor, retweet_terms=retweet_terms), F.lit(ROUTE_LOAD)))
    return raw.withColumn("route", route).where(F.col("route").isNotNull())


def first_landing(raw: DataFrame) -> DataFrame:
    """Row of each post id that landed first (smallest fetched_at, then page_id)."""
    from postyard.operators.common import pick_per_key
    return pick_per_key(raw, ["id"], ["fetched_at", "page_id"], latest=False)


def distinct_posts(raw: DataFrame) -> DataFrame:
    """One row per post id as given: the copy fetched last (then greatest page)."""
    return latest_copy(raw.where(F.col("id").isNotNull()))


QUARANTINE_REASONS = ("bad_id", "bad_author", "bad_created_at", "bad_reply_id", "bad_json")


def quarantine_reason() -> Column:
    """First failed check of a raw row, NULL when it can be loaded."""
    bad_json = None
    for c in OBJECT_COLUMNS:
        cond = F.col(c).isNotNull() & ~is_json_object(F.col(c))
        bad_json = cond if bad_json is None else (bad_json | cond)
    return (F.when(~is_digit_id(F.col("id")), "bad_id")
            .when(~is_digit_id(F.col("author_id")), "bad_author")
            .when(parse_iso_utc(F.col("created_at")).isNull(), "bad_created_at")
            .when(F.col("in_reply_to_user_id").isNotNull()
                  & ~is_digit_id(F.col("in_reply_to_user_id")), "bad_reply_id")
            .when(bad_json, "bad_json"))


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", quarantine_reason())
