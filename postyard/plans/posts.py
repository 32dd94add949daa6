"""Queries over landed search results: cleaning, filters, cursor and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.functions.ids import digit_id
from postyard.functions.times import parse_iso_utc, seconds_between
from postyard.operators import posts as P
from postyard.operators import runs as R
from postyard.operators.common import asof_previous
from postyard.plans import sqlparts as S
from postyard.session import output_root
from postyard.sinks.files import write_and_read
from postyard.sources.tables import read_table


def post_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Every landed row in the typed, cleaned fourteen-field shape, with its page."""
    return P.clean_posts(read_table(spark, base, "raw_posts"), keep=("page_id",))


POST_CLEANING_SQL = f"""
SELECT page_id,
  {S.digit_id('id')} AS id, {S.digit_id('author_id')} AS author_id,
  {S.iso_utc('created_at')} AS created_at,
  {S.strip_non_ascii('text')} AS text, {S.strip_non_ascii('source')} AS source, lang,
  coalesce({S.json_strip_non_ascii('entities')}, '{{}}') AS entities,
  coalesce(public_metrics, '{{}}') AS public_metrics, coalesce(attachments, '{{}}') AS attachments,
  coalesce(geo, '{{}}') AS geo, coalesce(withheld, '{{}}') AS withheld,
  coalesce(list_transform(referenced_tweets, lambda r: to_json(r)::VARCHAR), []::VARCHAR[]) AS referenced_tweets,
  coalesce(possibly_sensitive, true) AS possibly_sensitive,
  {S.digit_id('in_reply_to_user_id')} AS in_reply_to_user_id
FROM raw_posts
"""


def keyword_filter(spark: SparkSession, base: str) -> DataFrame:
    """Rows mentioning any search term, with the terms matched (in term-list order)."""
    raw = read_table(spark, base, "raw_posts").select("page_id", "id", "text")
    with_terms = P.with_matched_terms(P.keyword_filter(raw))
    return with_terms.select("page_id", "id", "matched_terms")


KEYWORD_FILTER_SQL = f"""
SELECT page_id, id, {S.matched_terms()} AS matched_terms FROM raw_posts WHERE {S.any_term()}
"""


def exclude_retweets(spark: SparkSession, base: str) -> DataFrame:
    """Rows that are not retweets (originals, quotes and replies stay)."""
    raw = read_table(spark, base, "raw_posts").select("page_id", "id", "referenced_tweets")
    return P.exclude_retweets(raw).select("page_id", "id")


EXCLUDE_RETWEETS_SQL = """
SELECT page_id, id FROM raw_posts
WHERE NOT coalesce(list_bool_or(list_transform(referenced_tweets, lambda r: r.type = 'retweeted')), false)
"""


def since_cursor_filter(spark: SparkSession, base: str, cursor: int | None = None) -> DataFrame:
    """Rows with a digit id above the cursor (default: the saved posts cursor)."""
    if cursor is None:
        cursor = R.saved_cursor(read_table(spark, base, "jobs"))
    raw = read_table(spark, base, "raw_posts").select("page_id", "id")
    return P.since_cursor(raw, cursor).select("page_id", digit_id(F.col("id")).alias("id"))


SINCE_CURSOR_FILTER_SQL = f"""
SELECT page_id, {S.digit_id('id')} AS id FROM raw_posts
WHERE {S.digit_id('id')} IS NOT NULL
  AND ({S.saved_cursor()} IS NULL OR {S.digit_id('id')} > {S.saved_cursor()})
"""


def high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    """Cursor the next posts run starts from: the larger of the saved cursor and the
    largest landed id."""
    previous = R.saved_cursor(read_table(spark, base, "jobs"))
    raw = read_table(spark, base, "raw_posts")
    prev = F.lit(previous).cast("bigint")
    largest = F.max(digit_id(F.col("id")))
    return raw.agg(prev.alias("previous_cursor"),
                   F.coalesce(F.greatest(largest, prev), prev).alias("next_cursor"))


HIGH_WATER_MARK_SQL = f"""
SELECT {S.saved_cursor()} AS previous_cursor,
  coalesce(greatest(max({S.digit_id('id')}), {S.saved_cursor()}), {S.saved_cursor()}) AS next_cursor
FROM raw_posts
"""


def raw_post_quarantine(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Rows that cannot be loaded, with the first failed check. Every raw column of
    those rows is written to a new version of ``<out>/quarantine/raw_posts``."""
    raw = read_table(spark, base, "raw_posts")
    bad = P.with_quarantine_reason(raw).where(F.col("reason").isNotNull())
    written = write_and_read(bad, f"{(out_dir or output_root(spark)).rstrip('/')}/quarantine/raw_posts")
    return written.select("page_id", "fetched_at", "id", "reason")


def duplicate_post_report(spark: SparkSession, base: str) -> DataFrame:
    """Posts delivered more than once: copies, pages, runs and first/last landing."""
    raw = read_table(spark, base, "raw_posts").select("id", "page_id", "fetched_at")
    pages = read_table(spark, base, "search_pages").select("page_id", "run_id")
    # Per (id, page) first: the page-to-run join then sees one row per delivery page.
    per_page = raw.groupBy("id", "page_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("fetched_at").alias("_first"),
        F.max("fetched_at").alias("_last"))
    # Then per (id, run), so that pages and runs are plain counts of rows.
    per_run = per_page.join(pages, "page_id", "left").groupBy("id", "run_id").agg(
        F.sum("_n").alias("_n"), F.count("page_id").alias("_pages"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    out = per_run.groupBy("id").agg(
        F.sum("_n").alias("copies"), F.sum("_pages").alias("pages"), F.count("run_id").alias("runs"),
        F.min("_first").alias("first_fetched_at"), F.max("_last").alias("last_fetched_at"))
    return out.where(F.col("copies") > 1)


DUPLICATE_POST_REPORT_SQL = """
SELECT r.id, count(*) AS copies, count(DISTINCT r.page_id) AS pages, count(DISTINCT p.run_id) AS runs,
  min(r.fetched_at) AS first_fetched_at, max(r.fetched_at) AS last_fetched_at
FROM raw_posts r LEFT JOIN search_pages p USING (page_id)
GROUP BY r.id HAVING count(*) > 1
"""


def page_chain_order(spark: SparkSession, base: str) -> DataFrame:
    """Position of each page along its run's token chain, and whether the run's chain
    is broken. Positions come from pointer doubling over all runs at once, so the
    number of rounds grows with the logarithm of the longest run."""
    from postyard.operators.chains import chain_positions
    pages = read_table(spark, base, "search_pages")
    return chain_positions(pages)


def late_posts(spark: SparkSession, base: str) -> DataFrame:
    """Posts landed at or below the cursor in force when their run started."""
    jobs = read_table(spark, base, "jobs")
    pages = read_table(spark, base, "search_pages").select("page_id", "run_id")
    raw = read_table(spark, base, "raw_posts").select("page_id", "id")
    cursors = R.cursor_rows(jobs, R.POSTS_JOB_TYPE).select("id", "cursor")
    runs = pages.select("run_id").distinct()
    starts = asof_previous(runs, "run_id", cursors, "id", "cursor", "start_cursor")
    posts = (raw.withColumn("post_id", digit_id(F.col("id"))).where(F.col("post_id").isNotNull())
                .select("page_id", "post_id").distinct())
    joined = posts.join(pages, "page_id").join(starts.where(F.col("start_cursor").isNotNull()), "run_id")
    return (joined.where(F.col("post_id") <= F.col("start_cursor"))
                  .select("page_id", F.col("post_id").alias("id"), "run_id", "start_cursor"))


LATE_POSTS_SQL = f"""
WITH c AS (SELECT id, {S.json_cursor()} AS cursor FROM jobs WHERE type = 'getTweets'),
runs AS (SELECT DISTINCT run_id FROM search_pages),
starts AS (SELECT run_id, (SELECT arg_max(cursor, id) FROM c WHERE c.id < runs.run_id AND cursor IS NOT NULL) AS start_cursor FROM runs),
posts AS (SELECT DISTINCT page_id, {S.digit_id('id')} AS id FROM raw_posts WHERE {S.digit_id('id')} IS NOT NULL)
SELECT p.page_id, p.id, s.run_id, s.start_cursor
FROM posts p JOIN search_pages sp ON p.page_id = sp.page_id JOIN starts s ON s.run_id = sp.run_id
WHERE s.start_cursor IS NOT NULL AND p.id <= s.start_cursor
"""


def fetch_lag_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Per run: rows, distinct posts and the creation-to-landing lag in seconds."""
    raw = read_table(spark, base, "raw_posts").select("page_id", "id", "fetched_at", "created_at")
    pages = read_table(spark, base, "search_pages").select("page_id", "run_id")
    joined = raw.join(pages, "page_id")
    lag = seconds_between(F.col("fetched_at"), parse_iso_utc(F.col("created_at")))
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("posts"),
        F.min(lag).alias("min_lag_s"), F.avg(lag).alias("avg_lag_s"), F.max(lag).alias("max_lag_s"))


FETCH_LAG_BY_RUN_SQL = f"""
SELECT sp.run_id, count(*) AS rows, count(DISTINCT r.id) AS posts,
  min(lag) AS min_lag_s, avg(lag) AS avg_lag_s, max(lag) AS max_lag_s
FROM (SELECT *, (epoch_us(fetched_at) - epoch_us({S.iso_utc('created_at')})) / 1000000.0 AS lag FROM raw_posts) r
JOIN search_pages sp USING (page_id)
GROUP BY sp.run_id
"""


def run_post_yield(spark: SparkSession, base: str) -> DataFrame:
    """Per run: status, pages, empty pages, rows, distinct posts and posts seen first.

    Repeats of a post on a page are first collapsed into one row per (page, post)
    with a map-side combine, so rows per page, first landings and the page-to-run
    join see at most one row per delivery page. Each of the three reads only the
    raw_posts columns it needs; a post id NULL in the landing is not a post."""
    jobs = read_table(spark, base, "jobs").select(F.col("id").alias("run_id"), "status")
    pages = read_table(spark, base, "search_pages").select("page_id", "run_id")
    raw = read_table(spark, base, "raw_posts").select("page_id", "id", "fetched_at")

    per_post_page = raw.groupBy("page_id", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("fetched_at").alias("fetched_at"))
    per_page = per_post_page.groupBy("page_id").agg(F.sum("_n").alias("_rows"))
    posts = per_post_page.where(F.col("id").isNotNull())
    first_landing = P.first_landing(posts.select("id", "page_id", "fetched_at"))
    new_per_page = first_landing.groupBy("page_id").agg(F.count(F.lit(1)).alias("_new"))
    posts_per_run = (posts.join(pages, "page_id").select("run_id", "id").distinct()
                          .groupBy("run_id").agg(F.count(F.lit(1)).alias("posts")))

    page_stats = (pages.join(per_page, "page_id", "left").join(new_per_page, "page_id", "left"))
    runs = page_stats.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("_rows").isNull()).alias("empty_pages"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_new"), F.lit(0)).cast("bigint").alias("new_posts"))
    out = runs.join(posts_per_run, "run_id", "left").join(jobs, "run_id", "left")
    return out.select("run_id", "status", "pages", "empty_pages", "rows",
                      F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts"), "new_posts")


RUN_POST_YIELD_SQL = """
WITH first_landing AS (
  SELECT id, page_id FROM raw_posts WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, page_id) = 1),
pg AS (
  SELECT sp.page_id, sp.run_id,
    (SELECT count(*) FROM raw_posts r WHERE r.page_id = sp.page_id) AS n_rows,
    (SELECT count(*) FROM first_landing f WHERE f.page_id = sp.page_id) AS n_new
  FROM search_pages sp)
SELECT pg.run_id, j.status, count(*) AS pages, count(*) FILTER (WHERE n_rows = 0) AS empty_pages,
  sum(n_rows)::BIGINT AS rows,
  (SELECT count(DISTINCT r.id) FROM raw_posts r JOIN search_pages s2 USING (page_id) WHERE s2.run_id = pg.run_id) AS posts,
  sum(n_new)::BIGINT AS new_posts
FROM pg LEFT JOIN jobs j ON j.id = pg.run_id
GROUP BY pg.run_id, j.status
"""


RAW_POST_QUARANTINE_SQL = f"""
SELECT page_id, fetched_at, id, reason FROM (
  SELECT *, CASE
    WHEN {S.digit_id('id')} IS NULL THEN 'bad_id'
    WHEN {S.digit_id('author_id')} IS NULL THEN 'bad_author'
    WHEN {S.iso_utc('created_at')} IS NULL THEN 'bad_created_at'
    WHEN in_reply_to_user_id IS NOT NULL AND {S.digit_id('in_reply_to_user_id')} IS NULL THEN 'bad_reply_id'
    WHEN {' OR '.join(f"({c} IS NOT NULL AND NOT coalesce(json_valid({c}) AND json_type({c}) = 'OBJECT', false))"
                      for c in ('entities', 'public_metrics', 'attachments', 'geo', 'withheld'))} THEN 'bad_json'
  END AS reason FROM raw_posts)
WHERE reason IS NOT NULL
"""

PAGE_CHAIN_ORDER_SQL = """
WITH RECURSIVE heads AS (
  SELECT run_id, min(page_id) AS page_id FROM search_pages WHERE request_token IS NULL GROUP BY run_id),
succ AS (
  SELECT a.page_id, min(b.page_id) AS succ FROM search_pages a JOIN search_pages b
    ON a.run_id = b.run_id AND a.next_token = b.request_token GROUP BY a.page_id),
walk(page_id, position, path) AS (
  SELECT page_id, 1, [page_id] FROM heads
  UNION ALL
  SELECT s.succ, w.position + 1, list_append(w.path, s.succ) FROM walk w JOIN succ s ON s.page_id = w.page_id
  WHERE NOT list_contains(w.path, s.succ)),
placed AS (SELECT sp.*, w.position FROM search_pages sp LEFT JOIN walk w USING (page_id)),
runs AS (SELECT run_id, count(*) FILTER (WHERE position IS NULL) > 0
           OR arg_max_null(next_token, position) IS NOT NULL AS broken FROM placed GROUP BY run_id)
SELECT page_id, run_id, position::INTEGER AS position, broken FROM placed JOIN runs USING (run_id)
"""


def quarantine_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows that cannot be loaded, counted per search run and first failed check,
    next to the run's landed rows: the data-quality view of each run. Rows whose page
    is missing count under a NULL run."""
    raw = read_table(spark, base, "raw_posts")
    pages = read_table(spark, base, "search_pages").select("page_id", "run_id")
    checked = P.with_quarantine_reason(raw).select("page_id", "reason")
    per_page = checked.groupBy("page_id", "reason").agg(F.count(F.lit(1)).alias("_n"))
    with_run = per_page.join(pages, "page_id", "left")
    totals = with_run.groupBy(F.col("run_id").alias("_run")).agg(F.sum("_n").alias("_rows"))
    bad = (with_run.where(F.col("reason").isNotNull())
                   .groupBy("run_id", "reason").agg(F.sum("_n").alias("rows")))
    return bad.join(totals, F.col("run_id").eqNullSafe(F.col("_run"))).select(
        "run_id", "reason", F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / F.col("_rows")).alias("share"))


QUARANTINE_BY_RUN_SQL = f"""
WITH q AS ({RAW_POST_QUARANTINE_SQL.replace('SELECT page_id, fetched_at, id, reason FROM (', 'SELECT page_id, reason FROM (', 1)}),
r AS (SELECT sp.run_id, q.reason FROM q LEFT JOIN search_pages sp USING (page_id)),
t AS (SELECT sp.run_id, count(*) AS n FROM raw_posts rp LEFT JOIN search_pages sp USING (page_id) GROUP BY sp.run_id)
SELECT r.run_id, r.reason, count(*)::BIGINT AS rows, count(*) / any_value(t.n) AS share
FROM r JOIN t ON r.run_id IS NOT DISTINCT FROM t.run_id GROUP BY r.run_id, r.reason
"""
