"""Jobs that fill the posts table from many landed searches at once: all runs in turn, or
raw responses of the search service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.functions.ids import digit_id
from postyard.functions.text import SEARCH_TERMS
from postyard.operators import posts as P
from postyard.operators.common import pick_per_key
from postyard.operators.ranking import greatest_before
from postyard.plans import sqlparts as S
from postyard.session import cut_lineage, new_run_id, output_root
from postyard.sinks import files
from postyard.sources.envelopes import posts_from_pages
from postyard.sources.tables import read_table

# A retweet is left out when this is the only term it mentions.
RETWEET_TERMS = ("nft",)


def posts_catch_up(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load the posts of every landed search run into ``<out>/posts`` and return one row
    per run: the cursor it starts from, the one it leaves, and the posts fetched and loaded.

    A run takes only ids above the largest id of all runs before it. That bound is a running
    maximum over one row per run, so all runs load together and no post is loaded twice. The
    account of the runs is saved after the posts are: a call that fails is repeated from the
    same cursor, and with ``out_dir`` a later call loads only runs not yet accounted for. A run
    counts whole: call this once its pages have landed (``search_run_audit`` tells)."""
    out = (out_dir or output_root(spark)).rstrip("/")
    ledger = f"{out}/catch_up" + ("" if out_dir else f"/{new_run_id()}")
    done = files.read_current(spark, ledger)
    pages = read_table(spark, base, "search_pages").select("page_id", "run_id", F.col("fetched_at").alias("first_at"))
    if done is not None:
        pages = pages.join(done.select("run_id"), "run_id", "left_anti")
    raw = read_table(spark, base, "raw_posts").withColumn("post_id", digit_id(F.col("id"))).where("post_id is not null")

    newest = raw.groupBy("page_id").agg(F.max("post_id").alias("newest"))
    runs = pages.join(newest, "page_id", "left").groupBy("run_id").agg(
        F.min("first_at").alias("first_at"), F.max("newest").alias("newest"))
    runs = greatest_before(runs, ["first_at", "run_id"], "newest", "start_cursor")
    if done is not None:
        saved = done.agg(F.max("end_cursor")).first()[0]
        runs = runs.withColumn("start_cursor", F.greatest("start_cursor", F.lit(saved).cast("bigint")))
    runs = cut_lineage(runs.select("run_id", "start_cursor", F.greatest("start_cursor", "newest").alias("end_cursor")))

    # Only posts that will be loaded carry their fields through the shuffles.
    fields = P.clean_columns()
    post = F.when(P.load_condition(None, retweet_terms=RETWEET_TERMS),
                  F.struct(*[fields[c].alias(c) for c in P.POST_COLUMNS])).alias("post")
    wanted = pages.select("page_id", "run_id").join(runs.select("run_id", "start_cursor"), "run_id")
    fetched = raw.select("page_id", "post_id", "fetched_at", post).join(wanted, "page_id").where(
        F.col("start_cursor").isNull() | (F.col("post_id") > F.col("start_cursor"))).drop("start_cursor")
    fetched = cut_lineage(pick_per_key(fetched, ["run_id", "post_id"], ["fetched_at", "page_id"]))
    files.append_new_rows(fetched.where(F.col("post").isNotNull()).select("post.*"), f"{out}/posts", "id")

    counts = fetched.groupBy("run_id").agg(F.count(F.lit(1)).alias("fetched"), F.count("post").alias("loaded"))
    account = runs.join(counts, "run_id", "left").fillna(0, ["fetched", "loaded"])
    return files.write_and_read(account if done is None else done.unionByName(account), ledger)


_OTHER_TERMS = " OR ".join(S.term_hit("text", t) for t in SEARCH_TERMS if t not in RETWEET_TERMS)

POSTS_CATCH_UP_SQL = f"""
WITH fetched AS (SELECT run_id, {S.digit_id('id')} AS pid, text, referenced_tweets, r.fetched_at, page_id
  FROM raw_posts r JOIN search_pages p USING (page_id) WHERE {S.digit_id('id')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, pid ORDER BY r.fetched_at DESC, page_id DESC) = 1),
newest AS (SELECT run_id, max(pid) AS top FROM fetched GROUP BY run_id),
runs AS (SELECT run_id, top, max(top) OVER (ORDER BY first_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS start_cursor
  FROM (SELECT run_id, min(fetched_at) AS first_at FROM search_pages GROUP BY run_id) LEFT JOIN newest USING (run_id))
SELECT run_id, start_cursor, greatest(start_cursor, any_value(top)) AS end_cursor, count(pid) AS fetched,
  count(pid) FILTER (WHERE {S.any_term()} AND ({_OTHER_TERMS}
    OR NOT coalesce(list_bool_or(list_transform(referenced_tweets, lambda x: x.type = 'retweeted')), false))) AS loaded
FROM runs LEFT JOIN (SELECT f.* FROM fetched f JOIN runs USING (run_id) WHERE start_cursor IS NULL OR pid > start_cursor)
  USING (run_id)
GROUP BY run_id, start_cursor
"""


def load_responses(responses: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Load search responses (page_id, fetched_at, and the JSON document in ``value``) into
    ``<out>/posts`` and return the cleaned posts, one per id.

    Fields are read by name against one declared shape, so responses may leave out any field,
    and a response without data adds nothing. Of copies, the one fetched last counts."""
    order = ("fetched_at", "page_id")
    posts = P.clean_posts(posts_from_pages(responses, keep=order), keep=order).where(F.col("id").isNotNull())
    posts = cut_lineage(pick_per_key(posts, ["id"], list(order)).select(*P.POST_COLUMNS))
    files.append_new_rows(posts, f"{(out_dir or output_root(responses.sparkSession)).rstrip('/')}/posts", "id")
    return posts
