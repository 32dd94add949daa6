"""Declared schemas of the landed tables and readers for them.

Opaque objects (entities, metrics, payloads) are declared as text so unknown keys and
key order survive; they are parsed only where a job needs a field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REFERENCE = "struct<type:string,id:string>"

RAW_POSTS = (
    "page_id bigint, fetched_at timestamp, id string, author_id string, created_at string, "
    "text string, source string, lang string, possibly_sensitive boolean, "
    "in_reply_to_user_id string, referenced_tweets array<" + REFERENCE + ">, "
    "entities string, public_metrics string, attachments string, geo string, withheld string")

SEARCH_PAGES = ("page_id bigint, run_id bigint, fetched_at timestamp, request_token string, "
                "next_token string, result_count int")

JOBS = ("id bigint, uuid string, created_at timestamp, updated_at timestamp, status string, "
        "type string, details string")

JOB_CHANGES = "id bigint, seq bigint, changed_at timestamp, status string, details string"

HANDLE_SOURCES = "row_id bigint, address string, handle string"

PROFILE_ENTRY = (
    "struct<id:string,username:string,name:string,description:string,location:string,"
    "created_at:string,url:string,profile_image_url:string,pinned_tweet_id:string,"
    "protected:boolean,verified:boolean,entities:string,public_metrics:string,"
    "withheld:string>")

LOOKUP_ERROR = "struct<value:string,title:string,detail:string>"

LOOKUP_REPLIES = (f"reply_id bigint, requested_at timestamp, data array<{PROFILE_ENTRY}>, "
                  f"errors array<{LOOKUP_ERROR}>")

ADDRESSES = "id bigint, address string"

ADDRESS_PAGES = "address string, fetched_at timestamp, status_code int, html string"

NAME_TAGS = "id bigint, address string, name_tag string"

OWNER_CLAIMS = "claim_id bigint, address string, handle string, claimed_at timestamp"

SCHEMAS = {
    "raw_posts": RAW_POSTS,
    "search_pages": SEARCH_PAGES,
    "jobs": JOBS,
    "job_changes": JOB_CHANGES,
    "handle_sources": HANDLE_SOURCES,
    "lookup_replies": LOOKUP_REPLIES,
    "addresses": ADDRESSES,
    "address_pages": ADDRESS_PAGES,
    "name_tags": NAME_TAGS,
    "owner_claims": OWNER_CLAIMS,
}


def table_path(base: str, name: str) -> str:
    """Location of a landed table under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema (no inference, no extra columns)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None):
    """The same table as a streaming source: each new file is read once. A table
    landed as a folder is watched as such; a table landed as one file is watched
    through its parent folder, filtered to that file's name."""
    import os

    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
