"""Analyst reports over landed posts. Each starts from one row per post id (the copy
fetched last), so repeated deliveries never inflate a count. What a report needs of a long
field is worked out in the scan, so texts and JSON objects are never sorted or shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postyard.functions import json as J
from postyard.functions.ids import digit_id
from postyard.functions.text import matched_terms, mentions_any_term
from postyard.functions.times import parse_iso_utc
from postyard.operators.posts import distinct_posts
from postyard.plans import sqlparts as S
from postyard.sources.tables import read_table

# Authors listed per term by the top-authors report.
TOP_AUTHORS = 10

# Relative standard deviation asked of the distinct-author sketch.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile sketch (relative error 1 / accuracy).
QUANTILE_ACCURACY = 10_000

POSTS_SQL = f"posts AS (SELECT * FROM raw_posts WHERE id IS NOT NULL {S.LATEST_COPY})"


def _posts(spark: SparkSession, base: str, *cols: str | Column) -> DataFrame:
    raw = read_table(spark, base, "raw_posts").select("id", "page_id", "fetched_at", *cols)
    return distinct_posts(raw)


def _terms() -> Column:
    """Terms that a raw post mentions, NULL when there are none."""
    text = F.col("text")
    return F.when(mentions_any_term(text), matched_terms(text)).alias("terms")


def _post_terms(posts: DataFrame) -> DataFrame:
    """One row per (post, matched term)."""
    return posts.withColumn("term", F.explode("terms")).drop("terms")


def term_volume_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Posts and authors per search term per UTC hour (retweets included)."""
    posts = _posts(spark, base, "author_id", "created_at", _terms())
    posts = posts.withColumn("_ts", parse_iso_utc(F.col("created_at"))).where(F.col("_ts").isNotNull())
    hits = _post_terms(posts)
    return hits.groupBy("term", F.date_trunc("hour", F.col("_ts")).alias("hour")).agg(
        F.count_distinct("id").alias("posts"), F.count_distinct("author_id").alias("authors"))


TERM_VOLUME_HOURLY_SQL = f"""
WITH {POSTS_SQL},
hits AS (SELECT id, author_id, {S.iso_utc('created_at')} AS ts, unnest({S.matched_terms()}) AS term FROM posts)
SELECT term, date_trunc('hour', ts) AS hour, count(DISTINCT id) AS posts, count(DISTINCT author_id) AS authors
FROM hits WHERE ts IS NOT NULL GROUP BY ALL
"""


def top_authors_by_term(spark: SparkSession, base: str, k: int = TOP_AUTHORS) -> DataFrame:
    """The ``k`` authors with most matching posts per term (ties: smaller author id).

    Counts are pre-aggregated per (term, author) with a map-side combine, so a hot
    author costs one partial row per task; the rank filter uses a literal bound, so
    Spark keeps only ``k`` rows per term in each task before the final sort."""
    hits = _post_terms(_posts(spark, base, "author_id", _terms()))
    counts = hits.groupBy("term", "author_id").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("term").orderBy(F.col("posts").desc(),
                                           digit_id(F.col("author_id")).asc_nulls_last(),
                                           F.col("author_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    ranked = ranked.where(F.col("rank") <= F.lit(k))
    return ranked.select("term", F.col("rank").cast("int").alias("rank"),
                         digit_id(F.col("author_id")).alias("author_id"), "posts")


TOP_AUTHORS_BY_TERM_SQL = f"""
WITH {POSTS_SQL},
hits AS (SELECT id, author_id, unnest({S.matched_terms()}) AS term FROM posts),
counts AS (SELECT term, author_id, count(*) AS posts FROM hits GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY posts DESC,
  {S.digit_id('author_id')} ASC NULLS LAST, author_id) AS rank FROM counts)
SELECT term, rank::INTEGER AS rank, {S.digit_id('author_id')} AS author_id, posts FROM ranked WHERE rank <= {TOP_AUTHORS}
"""


def daily_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """``id, author_id, day, tag`` per lower-cased hashtag of every post, from
    ``entities.hashtags[].tag``, with the UTC day of the post."""
    entities = F.from_json(F.col("entities"), "struct<hashtags: array<struct<tag: string>>>")
    tags = F.when(J.is_json_object(F.col("entities")), entities["hashtags"]["tag"])
    posts = _posts(spark, base, "author_id", "created_at", tags.alias("tags"))
    posts = posts.withColumn("_ts", parse_iso_utc(F.col("created_at"))).where(F.col("_ts").isNotNull())
    exploded = posts.select("id", "author_id", F.to_date("_ts").alias("day"), F.explode("tags").alias("tag"))
    return exploded.where(F.col("tag").isNotNull()).withColumn("tag", F.lower("tag"))


def hashtag_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Posts per lower-cased hashtag per UTC day."""
    return daily_hashtags(spark, base).groupBy("day", "tag").agg(F.count_distinct("id").alias("posts"))


HASHTAG_DAILY_COUNTS_SQL = f"""
WITH {POSTS_SQL},
p AS (SELECT id, {S.iso_utc('created_at')} AS ts, entities FROM posts
      WHERE json_valid(entities) AND json_type(entities) = 'OBJECT'),
t AS (SELECT id, ts, unnest(from_json(entities, '{{"hashtags":[{{"tag":"VARCHAR"}}]}}').hashtags) AS h FROM p WHERE ts IS NOT NULL)
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, lower(h.tag) AS tag, count(DISTINCT id) AS posts
FROM t WHERE h.tag IS NOT NULL GROUP BY ALL
"""


def approx_distinct_authors_daily(spark: SparkSession, base: str,
                                  rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per UTC day. Copies of a post carry
    the same author and day, so no de-duplication is needed before the sketch."""
    raw = read_table(spark, base, "raw_posts").select("author_id", "created_at")
    ts = parse_iso_utc(F.col("created_at"))
    return (raw.where(ts.isNotNull())
               .groupBy(F.to_date(ts).alias("day"))
               .agg(F.approx_count_distinct("author_id", rsd).cast("double").alias("authors_estimate")))


def like_count_quantiles(spark: SparkSession, base: str,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact post count and sketched p50/p90/p99 of like_count per language."""
    likes = J.json_int(J.parse(F.col("public_metrics")), "like_count")
    with_likes = _posts(spark, base, "lang", likes.alias("likes")).where(F.col("likes").isNotNull())
    q = F.percentile_approx("likes", [0.5, 0.9, 0.99], accuracy)
    agg = with_likes.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
    return agg.select("lang", "posts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def reply_edges(spark: SparkSession, base: str) -> DataFrame:
    """Who replies to whom: distinct replies and first/last reply time per pair."""
    posts = _posts(spark, base, "author_id", "in_reply_to_user_id", "created_at")
    a, b = digit_id(F.col("author_id")), digit_id(F.col("in_reply_to_user_id"))
    ts = parse_iso_utc(F.col("created_at"))
    edges = posts.select(a.alias("author_id"), b.alias("in_reply_to_user_id"), "id", ts.alias("_ts"))
    return (edges.where(F.col("author_id").isNotNull() & F.col("in_reply_to_user_id").isNotNull())
                 .groupBy("author_id", "in_reply_to_user_id")
                 .agg(F.count(F.lit(1)).alias("replies"), F.min("_ts").alias("first_at"),
                      F.max("_ts").alias("last_at")))


REPLY_EDGES_SQL = f"""
WITH {POSTS_SQL}
SELECT {S.digit_id('author_id')} AS author_id, {S.digit_id('in_reply_to_user_id')} AS in_reply_to_user_id,
  count(*) AS replies, min({S.iso_utc('created_at')}) AS first_at, max({S.iso_utc('created_at')}) AS last_at
FROM posts WHERE {S.digit_id('author_id')} IS NOT NULL AND {S.digit_id('in_reply_to_user_id')} IS NOT NULL
GROUP BY ALL
"""


def reference_type_mix(spark: SparkSession, base: str) -> DataFrame:
    """Posts per UTC day and kind (reference type, or ``none``)."""
    posts = _posts(spark, base, "created_at", "referenced_tweets")
    ts = parse_iso_utc(F.col("created_at"))
    kinds = F.array_distinct(F.transform(F.col("referenced_tweets"), lambda r: r["type"]))
    kinds = F.when(F.coalesce(F.size(F.col("referenced_tweets")), F.lit(0)) <= 0,
                   F.array(F.lit("none"))).otherwise(kinds)
    rows = posts.where(ts.isNotNull()).select("id", F.to_date(ts).alias("day"),
                                              F.explode(kinds).alias("kind"))
    return rows.groupBy("day", "kind").agg(F.count(F.lit(1)).alias("posts"))


REFERENCE_TYPE_MIX_SQL = f"""
WITH {POSTS_SQL},
k AS (SELECT id, ({S.iso_utc('created_at')} AT TIME ZONE 'UTC')::DATE AS day,
  unnest(CASE WHEN referenced_tweets IS NULL OR len(referenced_tweets) = 0 THEN ['none']
              ELSE list_distinct(list_transform(referenced_tweets, lambda r: r.type)) END) AS kind
  FROM posts WHERE {S.iso_utc('created_at')} IS NOT NULL)
SELECT day, kind, count(*) AS posts FROM k GROUP BY ALL
"""


def author_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per author: posts, posts mentioning a term, languages and active period.
    The aggregation combines map-side, so an author with a large share of posts
    costs one partial row per task, not one task holding all of them."""
    posts = _posts(spark, base, "author_id", mentions_any_term(F.col("text")).alias("mentions"), "lang", "created_at")
    ts = parse_iso_utc(F.col("created_at"))
    return posts.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if("mentions").alias("term_posts"),
        F.count_distinct("lang").alias("langs"),
        F.min(ts).alias("first_at"), F.max(ts).alias("last_at"))


AUTHOR_ACTIVITY_SQL = f"""
WITH {POSTS_SQL}
SELECT author_id, count(*) AS posts, count(*) FILTER (WHERE {S.any_term()}) AS term_posts,
  count(DISTINCT lang) AS langs, min({S.iso_utc('created_at')}) AS first_at, max({S.iso_utc('created_at')}) AS last_at
FROM posts GROUP BY author_id
"""


# Hours before an hour that say what is usual for a term.
BURST_WINDOW = 168


def term_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Hours in which a term was posted more often than the mean of the 168 hours before plus
    three standard deviations. A term's first 168 hours have nothing to compare with.

    Silent hours add nothing to a sum, so none need filling in: the windows run over the hours
    that have posts, and sums are divided by 168. The test is written in whole numbers."""
    posts = _posts(spark, base, _hour(), _terms())
    hourly = _post_terms(posts.where("hour is not null")).groupBy("term", "hour").agg(F.count(F.lit(1)).alias("posts"))
    seconds = F.unix_seconds("hour")
    before = Window.partitionBy("term").orderBy(seconds).rangeBetween(-BURST_WINDOW * 3600, -3600)
    exact = F.col("posts").cast("decimal(18,0)")
    seen = hourly.withColumns({
        "total": F.coalesce(F.sum("posts").over(before), F.lit(0)),
        "squares": F.coalesce(F.sum(exact * exact).over(before), F.lit(0)),
        "since": F.min(seconds).over(Window.partitionBy("term"))})
    above = (F.col("posts") * BURST_WINDOW - F.col("total")).cast("decimal(18,0)")
    total = F.col("total").cast("decimal(18,0)")
    burst = (above > 0) & (above * above > (F.col("squares") * BURST_WINDOW - total * total) * 9)
    return seen.where(burst & (seconds >= F.col("since") + BURST_WINDOW * 3600)).select(
        "term", "hour", "posts", (F.col("total") / BURST_WINDOW).alias("week_avg"))


def _hour() -> Column:
    return F.date_trunc("hour", parse_iso_utc(F.col("created_at"))).alias("hour")


TERM_BURSTS_SQL = f"""
WITH {POSTS_SQL},
hits AS (SELECT date_trunc('hour', {S.iso_utc('created_at')}) AS hour, unnest({S.matched_terms()}) AS term FROM posts),
hourly AS (SELECT term, hour, count(*) AS n FROM hits WHERE hour IS NOT NULL GROUP BY ALL),
filled AS (SELECT term, hour, coalesce(n, 0) AS n FROM (SELECT term, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
  FROM hourly GROUP BY term) LEFT JOIN hourly USING (term, hour)),
seen AS (SELECT *, avg(n) OVER week AS week_avg, stddev_pop(n) OVER week AS spread, row_number() OVER (PARTITION BY term ORDER BY hour) AS i
  FROM filled WINDOW week AS (PARTITION BY term ORDER BY hour ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING))
SELECT term, hour, n AS posts, week_avg FROM seen WHERE i > 168 AND n > week_avg + 3 * spread
"""

# A pause of this length ends an author's session.
SESSION_GAP_MINUTES = 30


def author_sessions(spark: SparkSession, base: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each author's posts in sessions: a post less than ``gap_minutes`` after the one before
    belongs to the same session.

    Posts within one stretch of ``gap_minutes`` always share a session, so they are counted per
    stretch first, before any shuffle. Sessions are then joined up from these counts, of which
    an author has at most 48 a day, however many posts there are."""
    posts = _posts(spark, base, "author_id", parse_iso_utc(F.col("created_at")).alias("at")).where("at is not null")
    gap = gap_minutes * 60 * 1_000_000
    stretches = posts.groupBy("author_id", F.floor(F.unix_micros("at") / gap).alias("stretch")).agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count(F.lit(1)).alias("posts"))
    in_order = Window.partitionBy("author_id").orderBy("stretch")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    numbered = stretches.withColumn("starts", F.coalesce((pause >= gap).cast("int"), F.lit(1))).withColumn(
        "session", F.sum("starts").over(in_order))
    return numbered.groupBy("author_id", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("posts").alias("posts")).drop("session")


AUTHOR_SESSIONS_SQL = f"""
WITH {POSTS_SQL},
timed AS (SELECT id, author_id, {S.iso_utc('created_at')} AS ts FROM posts WHERE {S.iso_utc('created_at')} IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER own >= INTERVAL 30 MINUTE, true)::INTEGER AS starts FROM timed
  WINDOW own AS (PARTITION BY author_id ORDER BY ts, id)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY author_id ORDER BY ts, id) AS session FROM marked)
SELECT author_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS posts FROM numbered GROUP BY author_id, session
"""
