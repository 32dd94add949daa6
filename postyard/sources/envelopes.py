"""Service replies landed as JSON text, one envelope per line.

``from_json`` on the text (rather than ``spark.read.json``) decodes ``\\uXXXX`` escapes
and keeps the key order of the opaque objects, which are declared as strings so that
unknown keys survive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.sources.tables import PROFILE_ENTRY, REFERENCE

POST_ENTRY = (
    "struct<id:string,author_id:string,created_at:string,text:string,source:string,lang:string,"
    "possibly_sensitive:boolean,in_reply_to_user_id:string,referenced_tweets:array<" + REFERENCE + ">,"
    "entities:string,public_metrics:string,attachments:string,geo:string,withheld:string>")

SEARCH_PAGE = f"struct<data:array<{POST_ENTRY}>,meta:struct<newest_id:string,next_token:string>>"

LOOKUP_PAGE = f"struct<data:array<{PROFILE_ENTRY}>,errors:array<struct<value:string,title:string,detail:string>>>"

HANDLE_QUERY = "struct<data:array<struct<address:string,handle:string>>>"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Envelope text with the file it came from."""
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file_path"))


def posts_from_pages(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per post of every search-result page; a page without ``data`` gives no
    rows. ``newest_id`` and ``next_token`` of the page ride along, and so do the columns
    ``keep`` of ``lines``."""
    page = F.from_json(F.col("value"), SEARCH_PAGE, {"mode": "FAILFAST"})
    parsed = lines.select(*keep, page.alias("p"))
    return parsed.select(*keep, F.col("p.meta.newest_id").alias("page_newest_id"),
                         F.col("p.meta.next_token").alias("page_next_token"),
                         F.inline(F.coalesce(F.col("p.data"), F.array().cast(f"array<{POST_ENTRY}>"))))


def handles_from_query(lines: DataFrame) -> DataFrame:
    """One row per entry of a saved query's ``data`` envelope, numbered within its file
    (``row_id``) so review rows can be traced back."""
    parsed = lines.select("file_path", F.from_json(F.col("value"), HANDLE_QUERY).alias("q"))
    exploded = parsed.select("file_path", F.posexplode(F.col("q.data")).alias("row_id", "e"))
    return exploded.select("file_path", F.col("row_id").cast("bigint").alias("row_id"),
                           F.col("e.address").alias("address"), F.col("e.handle").alias("handle"))
