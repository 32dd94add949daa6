"""Queries over handle sources and landed lookup replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.functions.ids import digit_id
from postyard.operators import handles as H
from postyard.operators import profiles as PR
from postyard.operators.spelling import closest_names
from postyard.plans import sqlparts as S
from postyard.session import output_root
from postyard.sinks import files
from postyard.sources.tables import read_table


def _classified(spark: SparkSession, base: str) -> DataFrame:
    return H.classify_handles(read_table(spark, base, "handle_sources"))


def normalize_handles(spark: SparkSession, base: str) -> DataFrame:
    """Each source row's handle with URL and at-sign decorations stripped."""
    return _classified(spark, base).select("row_id", "handle", "username")


NORMALIZE_HANDLES_SQL = f"SELECT row_id, handle, {S.username()} AS username FROM handle_sources"


def validate_handles(spark: SparkSession, base: str) -> DataFrame:
    """Each source row's normalised name and rejection reason (NULL when accepted)."""
    return _classified(spark, base).select("row_id", "username", "reason")


VALIDATE_HANDLES_SQL = f"WITH {S.CLASSIFIED} SELECT row_id, username, reason FROM classified"


def distinct_handles(spark: SparkSession, base: str) -> DataFrame:
    return H.distinct_handles(read_table(spark, base, "handle_sources").select("handle"))


DISTINCT_HANDLES_SQL = "SELECT handle, count(*) AS source_rows FROM handle_sources GROUP BY handle"


def accepted_usernames(spark: SparkSession, base: str) -> DataFrame:
    return H.accepted_usernames(_classified(spark, base))


ACCEPTED_USERNAMES_SQL = f"""WITH {S.CLASSIFIED}
SELECT lookup_key, count(*) AS source_rows, count(DISTINCT handle) AS spellings
FROM classified WHERE lookup_key IS NOT NULL GROUP BY lookup_key"""


def assign_batches(spark: SparkSession, base: str) -> DataFrame:
    """Distinct lookup keys ranked by character code and cut into batches of 100."""
    return H.assign_batches(H.lookup_keys(_classified(spark, base)))


ASSIGN_BATCHES_SQL = f"""WITH {S.CLASSIFIED},
k AS (SELECT DISTINCT lookup_key FROM classified WHERE lookup_key IS NOT NULL)
SELECT lookup_key, rank, (rank - 1) // 100 AS batch FROM (
  SELECT lookup_key, row_number() OVER (ORDER BY lookup_key COLLATE "binary") AS rank FROM k)"""


def batch_key_list(spark: SparkSession, base: str) -> DataFrame:
    return H.batch_key_list(assign_batches(spark, base))


BATCH_KEY_LIST_SQL = f"""WITH b AS ({ASSIGN_BATCHES_SQL})
SELECT batch, count(*)::INTEGER AS keys, string_agg(lookup_key, ',' ORDER BY lookup_key COLLATE "binary") AS key_list
FROM b GROUP BY batch"""


def rejected_source_rows(spark: SparkSession, base: str) -> DataFrame:
    return H.rejected_source_rows(_classified(spark, base))


REJECTED_SOURCE_ROWS_SQL = f"""WITH {S.CLASSIFIED}
SELECT row_id, address, handle, reason FROM classified WHERE reason IS NOT NULL"""


def failed_lookup_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every source row whose key the lookup reported as not found (and never found)."""
    failed = PR.failed_keys(read_table(spark, base, "lookup_replies"))
    rows = _classified(spark, base).where(F.col("lookup_key").isNotNull())
    return rows.join(failed, "lookup_key", "left_semi").select("row_id", "address", "handle", "lookup_key")


FAILED_LOOKUP_ROWS_SQL = f"""WITH {S.CLASSIFIED}, {S.ENTRIES}, {S.FAILED}
SELECT row_id, address, handle, lookup_key FROM classified WHERE lookup_key IN (SELECT lookup_key FROM failed)"""


def review_rows_frame(classified: DataFrame, replies: DataFrame) -> DataFrame:
    """Rejected rows with their reason plus accepted rows whose lookup failed."""
    return rows_to_review(classified, PR.failed_keys(replies))


def rows_to_review(classified: DataFrame, failed_keys: DataFrame) -> DataFrame:
    columns = ["row_id", "address", "handle", "reason"]
    rejected = classified.where(F.col("reason").isNotNull()).select(*columns)
    accepted = classified.where(F.col("reason").isNull() & F.col("lookup_key").isNotNull())
    failed = accepted.join(failed_keys, "lookup_key", "left_semi")
    return rejected.unionByName(failed.withColumn("reason", F.lit("lookup_failed")).select(*columns))


REVIEW_SCHEMA = "row_id bigint, address string, handle string, reason string"


def review_rows(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Rows needing review, written as the review CSV (header, row_id, raw handles
    exact) and returned as read back from it."""
    rows = review_rows_frame(_classified(spark, base), read_table(spark, base, "lookup_replies"))
    path = files.write_review_csv(rows, f"{(out_dir or output_root(spark)).rstrip('/')}/review/handles")
    return files.read_review_csv(spark, path, REVIEW_SCHEMA)


REVIEW_ROWS_SQL = f"""WITH {S.CLASSIFIED}, {S.ENTRIES}, {S.FAILED}
SELECT row_id, address, handle, coalesce(reason, CASE WHEN lookup_key IN (SELECT lookup_key FROM failed)
  THEN 'lookup_failed' END) AS reason
FROM classified WHERE reason IS NOT NULL OR lookup_key IN (SELECT lookup_key FROM failed)"""


def lookup_reply_scan(spark: SparkSession, base: str) -> DataFrame:
    return PR.reply_entries(read_table(spark, base, "lookup_replies"))


LOOKUP_REPLY_SCAN_SQL = f"""WITH {S.ENTRIES}
SELECT reply_id, requested_at, {', '.join(f'e.{f} AS {f}' for f in PR.ENTRY_FIELDS)} FROM entries"""


def follower_changes(spark: SparkSession, base: str) -> DataFrame:
    """Profiles returned by more than one lookup entry, with followers at the first and
    latest sighting: how audiences of the looked-up accounts move between lookups."""
    return PR.follower_changes(read_table(spark, base, "lookup_replies"))


FOLLOWER_CHANGES_SQL = f"""
WITH e AS (SELECT reply_id, requested_at, generate_subscripts(data, 1) AS pos, unnest(data) AS p
           FROM lookup_replies WHERE data IS NOT NULL),
s AS (SELECT {S.digit_id('p.id')} AS id, p.username AS username,
        {S.json_int('p.public_metrics', 'followers_count')} AS followers, requested_at, reply_id, pos FROM e),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY requested_at, reply_id, pos) AS rn_first,
        row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, reply_id DESC, pos DESC) AS rn_last
      FROM s WHERE id IS NOT NULL)
SELECT id, max(username) FILTER (WHERE rn_last = 1) AS username, count(*) AS sightings,
  min(requested_at) AS first_seen, max(requested_at) AS last_seen,
  max(followers) FILTER (WHERE rn_first = 1) AS first_followers,
  max(followers) FILTER (WHERE rn_last = 1) AS last_followers,
  max(followers) FILTER (WHERE rn_last = 1) - max(followers) FILTER (WHERE rn_first = 1) AS follower_change
FROM o GROUP BY id HAVING count(*) > 1
"""


def lookup_error_keys(spark: SparkSession, base: str) -> DataFrame:
    return PR.error_keys(read_table(spark, base, "lookup_replies"))


LOOKUP_ERROR_KEYS_SQL = """SELECT reply_id, x.value AS value, lower(x.value) AS lookup_key
FROM (SELECT reply_id, unnest(errors) AS x FROM lookup_replies WHERE errors IS NOT NULL)"""


def resolve_profiles(spark: SparkSession, base: str) -> DataFrame:
    keys = H.lookup_keys(_classified(spark, base))
    return PR.resolve_keys(keys, read_table(spark, base, "lookup_replies"))


RESOLVE_PROFILES_SQL = f"""WITH {S.CLASSIFIED}, {S.ENTRIES}, {S.FOUND}, {S.FAILED},
k AS (SELECT DISTINCT lookup_key FROM classified WHERE lookup_key IS NOT NULL)
SELECT k.lookup_key,
  CASE WHEN f.lookup_key IS NOT NULL THEN 'found' WHEN k.lookup_key IN (SELECT lookup_key FROM failed)
       THEN 'failed' ELSE 'not_requested' END AS status,
  {S.digit_id('f.id')} AS profile_id, f.username
FROM k LEFT JOIN found f USING (lookup_key)"""


def profile_table(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One cleaned row per profile id returned by any reply (latest reply wins),
    written as a new version of ``<out>/profile_table`` ordered by id."""
    profiles = PR.profile_table(read_table(spark, base, "lookup_replies"))
    return files.write_and_read(profiles, f"{(out_dir or output_root(spark)).rstrip('/')}/profile_table",
                                sort_by=["id"], range_partition=True)


PROFILE_TABLE_SQL = f"""WITH {S.ENTRIES},
latest AS (SELECT e.* FROM entries WHERE {S.digit_id('e.id')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {S.digit_id('e.id')} ORDER BY requested_at DESC, reply_id DESC) = 1)
SELECT {S.digit_id('id')} AS id, {S.strip_non_ascii('description')} AS description,
  coalesce({S.strip_non_ascii('location')}, '') AS location,
  coalesce({S.json_strip_non_ascii('entities')}, '{{}}') AS entities,
  {S.strip_non_ascii('name')} AS name, coalesce(pinned_tweet_id, '') AS pinned_tweet_id,
  profile_image_url, protected, {S.iso_utc('created_at')} AS created_at, public_metrics, url, username,
  verified, protected AS protect
FROM latest"""


def address_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Each source row whose key resolves, with the profile it resolves to."""
    found = PR.found_by_key(read_table(spark, base, "lookup_replies")).select(
        "lookup_key", digit_id(F.col("id")).alias("profile_id"), "username")
    rows = _classified(spark, base).where(F.col("lookup_key").isNotNull()).select("row_id", "address", "lookup_key")
    return rows.join(found, "lookup_key").select("row_id", "address", "profile_id", "username")


ADDRESS_PROFILES_SQL = f"""WITH {S.CLASSIFIED}, {S.ENTRIES}, {S.FOUND}
SELECT c.row_id, c.address, {S.digit_id('f.id')} AS profile_id, f.username
FROM classified c JOIN found f USING (lookup_key)"""


def handle_resolution_summary(spark: SparkSession, base: str) -> DataFrame:
    """Source rows and distinct raw handles per final outcome."""
    classified = _classified(spark, base)
    resolved = PR.resolve_keys(H.lookup_keys(classified), read_table(spark, base, "lookup_replies"))
    outcome_of_key = resolved.select(
        "lookup_key", F.when(F.col("status") == "failed", "lookup_failed").otherwise(F.col("status"))
        .alias("_key_outcome"))
    # One row per distinct raw handle (NULL is one group) before the join, so a handle
    # carried by many source rows reaches the join as a single counted row.
    per_handle = classified.groupBy("handle", "lookup_key", "reason").agg(
        F.count(F.lit(1)).alias("_rows"))
    rows = per_handle.join(outcome_of_key, "lookup_key", "left")
    outcome = F.coalesce(F.col("reason"), F.col("_key_outcome"))
    return rows.groupBy(outcome.alias("outcome")).agg(
        F.sum("_rows").cast("bigint").alias("source_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_handles"))


HANDLE_RESOLUTION_SUMMARY_SQL = f"""WITH {S.CLASSIFIED}, {S.ENTRIES}, {S.FOUND}, {S.FAILED},
o AS (SELECT handle, coalesce(reason, CASE WHEN lookup_key IN (SELECT lookup_key FROM found) THEN 'found'
  WHEN lookup_key IN (SELECT lookup_key FROM failed) THEN 'lookup_failed' ELSE 'not_requested' END) AS outcome
  FROM classified)
SELECT outcome, count(*) AS source_rows, (count(DISTINCT handle) + max(CASE WHEN handle IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_handles
FROM o GROUP BY outcome"""


def handle_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """For each name that no lookup found, the known usernames closest to it, if any is within
    two edits. Names are compared in lower case."""
    replies = read_table(spark, base, "lookup_replies")
    known = PR.reply_entries(replies).select(F.lower("username").alias("name")).where("name != ''").distinct()
    missing = PR.failed_keys(replies).select(F.col("lookup_key").alias("name")).where("name != ''")
    return closest_names(missing, known)


HANDLE_SUGGESTIONS_SQL = f"""
WITH {S.ENTRIES}, {S.FAILED},
known AS (SELECT DISTINCT lower(e.username) AS suggestion FROM entries WHERE e.username != ''),
pairs AS (SELECT lookup_key AS name, suggestion, levenshtein(lookup_key, suggestion)::INTEGER AS distance
  FROM failed, known WHERE lookup_key != '' AND abs(length(lookup_key) - length(suggestion)) <= 2)
SELECT * FROM pairs WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY name)
"""
