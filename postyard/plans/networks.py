"""How posts and accounts refer to each other: reach of single posts, whole reply threads and
the place of each account in the reply graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.functions.ids import digit_id
from postyard.functions.times import parse_iso_utc
from postyard.operators import graphs
from postyard.operators.chains import thread_roots
from postyard.operators.posts import distinct_posts
from postyard.operators.similar_sets import similar_sets
from postyard.plans import sqlparts as S
from postyard.plans.analytics import POSTS_SQL, daily_hashtags
from postyard.session import cut_lineage
from postyard.sources.tables import read_table

RETWEET, QUOTE, REPLY = "retweeted", "quoted", "replied_to"

# Accounts are compared once they used hashtags this often, counting each tag once a day, and
# reported when this percentage of what either of two accounts used is common to both.
MIN_TAG_DAYS = 3
SHARED_TAG_PERCENT = 50


def _posts(spark: SparkSession, base: str, *more: Column) -> DataFrame:
    """One row per post: id, author_id, created_at as a time, and ``more``."""
    raw = read_table(spark, base, "raw_posts")
    return distinct_posts(raw.select("id", "page_id", "fetched_at", "author_id",
                                     parse_iso_utc(F.col("created_at")).alias("at"), *more))


def post_amplification(spark: SparkSession, base: str) -> DataFrame:
    """Per post that others refer to, landed or not: its author, the posts that retweet,
    quote or answer it, the accounts behind them and the first and last of them."""
    kinds = F.array_distinct(F.filter("referenced_tweets", lambda r: r["id"].isNotNull()
                                      & r["type"].isin(RETWEET, QUOTE, REPLY)))
    links = _posts(spark, base, kinds.alias("links")).select("author_id", "at", F.inline("links"))

    def count(kind: str) -> Column:
        return F.count_if(F.col("type") == kind)

    reach = links.groupBy(F.col("id").alias("post_id")).agg(
        count(RETWEET).alias("retweets"), count(QUOTE).alias("quotes"), count(REPLY).alias("replies"),
        F.count_distinct("author_id").alias("accounts"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    authors = _posts(spark, base).select(F.col("id").alias("post_id"), "author_id")
    return reach.join(authors, "post_id", "left").select(
        "post_id", "author_id", "retweets", "quotes", "replies", "accounts", "first_at", "last_at")


POST_AMPLIFICATION_SQL = f"""
WITH {POSTS_SQL},
links AS (SELECT id, author_id, {S.iso_utc('created_at')} AS ts, unnest(referenced_tweets, recursive := false) AS r FROM posts),
reach AS (SELECT r.id AS post_id, count(DISTINCT id) FILTER (WHERE r.type = 'retweeted') AS retweets,
  count(DISTINCT id) FILTER (WHERE r.type = 'quoted') AS quotes,
  count(DISTINCT id) FILTER (WHERE r.type = 'replied_to') AS replies,
  count(DISTINCT author_id) AS accounts, min(ts) AS first_at, max(ts) AS last_at
  FROM links WHERE r.id IS NOT NULL AND r.type IN ('retweeted', 'quoted', 'replied_to') GROUP BY 1)
SELECT post_id, author_id, retweets, quotes, replies, accounts, first_at, last_at
FROM reach LEFT JOIN posts ON posts.id = post_id
"""


def conversation_threads(spark: SparkSession, base: str) -> DataFrame:
    """Per post that started a thread of replies, landed or not: the posts and authors in
    it, the steps to its farthest reply and its latest post. Posts whose parents run in a
    loop have no start and are left out."""
    parent = F.get(F.filter("referenced_tweets", lambda r: r["type"] == REPLY), 0)["id"]
    posts = cut_lineage(_posts(spark, base, parent.alias("parent")).select("id", "author_id", "at", "parent"))
    replies = thread_roots(posts.select("id", "parent")).join(posts, "id").select("root_id", "steps", "author_id", "at")
    starts = posts.where(F.col("parent").isNull()).select(
        F.col("id").alias("root_id"), F.lit(0).cast("bigint").alias("steps"), "author_id", "at")
    threads = replies.unionByName(starts).groupBy("root_id").agg(
        (F.min("steps") == 0).alias("root_landed"), F.count(F.lit(1)).alias("posts"),
        F.count_distinct("author_id").alias("authors"), F.max("steps").cast("int").alias("max_depth"),
        F.max("at").alias("last_at"))
    return threads.where(F.col("max_depth") > 0)


CONVERSATION_THREADS_SQL = f"""
WITH RECURSIVE {POSTS_SQL},
p AS (SELECT id, author_id, {S.iso_utc('created_at')} AS ts,
  list_filter(referenced_tweets, lambda r: r.type = 'replied_to')[1].id AS parent FROM posts),
links AS (SELECT id, parent FROM p WHERE parent IS NOT NULL),
walk AS (
  SELECT DISTINCT parent AS root_id, parent AS id, 0 AS steps FROM links WHERE parent NOT IN (SELECT id FROM links)
  UNION ALL
  SELECT root_id, links.id, steps + 1 FROM walk JOIN links ON links.parent = walk.id)
SELECT root_id, bool_or(steps = 0 AND p.id IS NOT NULL) AS root_landed, count(p.id) AS posts,
  count(DISTINCT author_id) AS authors, max(steps) AS max_depth, max(ts) AS last_at
FROM walk LEFT JOIN p ON p.id = walk.id GROUP BY root_id
"""


def _replies(spark: SparkSession, base: str) -> DataFrame:
    """Each pair of different accounts of which one (replier) answered the other (author)."""
    posts = _posts(spark, base, digit_id(F.col("in_reply_to_user_id")).alias("author"))
    return posts.select(digit_id(F.col("author_id")).alias("replier"), "author").where("replier != author").distinct()


def author_influence(spark: SparkSession, base: str) -> DataFrame:
    """Per account in the reply graph: how many accounts answered it, and its influence, to
    which answers from influential accounts add more."""
    return graphs.influence(_replies(spark, base)).withColumnRenamed("account", "author_id")


def reply_cores(spark: SparkSession, base: str) -> DataFrame:
    """Per account in the reply graph, how tightly knit its closest circle is: the largest k
    for which it belongs to a group whose members each exchanged replies with k others of it."""
    pairs = _replies(spark, base).select(F.least("replier", "author").alias("a"), F.greatest("replier", "author").alias("b"))
    return graphs.core_numbers(pairs.distinct()).withColumnRenamed("account", "author_id")


def shared_hashtag_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that use the same hashtags on the same days as others do, as accounts run by
    one hand would: how many tags they used, counted once a day, and how many other accounts
    used exactly these, or at least half of them."""
    uses = daily_hashtags(spark, base).select(F.col("author_id").alias("owner"), F.concat_ws(" ", "day", "tag").alias("item"))
    found = similar_sets(uses, SHARED_TAG_PERCENT, MIN_TAG_DAYS).where("similar > 0")
    return found.select(F.col("owner").alias("author_id"), F.col("items").alias("tag_days"),
                        F.col("same").alias("same_accounts"), F.col("similar").alias("similar_accounts"))


SHARED_HASHTAG_ACCOUNTS_SQL = f"""
WITH {POSTS_SQL},
p AS (SELECT author_id, {S.iso_utc('created_at')} AS ts, entities FROM posts
      WHERE json_valid(entities) AND json_type(entities) = 'OBJECT'),
t AS (SELECT author_id, ts, unnest(from_json(entities, '{{"hashtags":[{{"tag":"VARCHAR"}}]}}').hashtags) AS h FROM p WHERE ts IS NOT NULL),
s AS (SELECT author_id, list(DISTINCT (ts AT TIME ZONE 'UTC')::DATE || ' ' || lower(h.tag)) AS uses
      FROM t WHERE h.tag IS NOT NULL GROUP BY author_id HAVING len(uses) >= {MIN_TAG_DAYS}),
pairs AS (SELECT a.author_id, len(a.uses) AS tag_days, len(b.uses) AS others, len(list_intersect(a.uses, b.uses)) AS shared
          FROM s a JOIN s b ON a.author_id <> b.author_id)
SELECT author_id, tag_days, count(*) FILTER (WHERE shared = tag_days AND shared = others) AS same_accounts, count(*) AS similar_accounts
FROM pairs WHERE 100 * shared >= {SHARED_TAG_PERCENT} * (tag_days + others - shared) GROUP BY author_id, tag_days
"""
