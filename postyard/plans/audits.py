"""Checks of landed searches before their posts are trusted."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.functions import json as J
from postyard.functions.ids import digit_id
from postyard.operators import runs as R
from postyard.operators.ranking import greatest_before
from postyard.plans import sqlparts as S
from postyard.session import output_root
from postyard.sinks import files
from postyard.sinks.runlog import run_history
from postyard.sources.tables import read_table

# Payload key of a queued repeat: the search run that it repeats.
REPEATS = "repeats_run"


def audited_runs(pages: DataFrame, posts: DataFrame) -> DataFrame:
    """Per search run: its pages, those whose next page never landed, those whose count differs
    from the posts that landed with them, and for an incomplete run the largest post id of all
    runs before it, from which to fetch again."""
    landed = posts.groupBy("page_id").agg(F.count_distinct("id").alias("posts"), F.max(digit_id(F.col("id"))).alias("newest"))
    asked_for = pages.where("request_token is not null").selectExpr("run_id", "request_token next_token", "true as followed").distinct()
    checked = pages.join(landed, "page_id", "left").join(asked_for, ["run_id", "next_token"], "left")
    runs = checked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("next_token").isNotNull() & F.col("followed").isNull()).alias("lost_pages"),
        F.count_if(F.col("result_count") != F.coalesce("posts", F.lit(0))).alias("miscounted_pages"),
        F.min("fetched_at").alias("first_at"), F.max("newest").alias("newest"))
    runs = greatest_before(runs, ["first_at", "run_id"], "newest", "since_id")
    complete = (F.col("lost_pages") == 0) & (F.col("miscounted_pages") == 0)
    return runs.withColumn("complete", complete).withColumn("since_id", F.when(~complete, F.col("since_id")))


def _repeat(run: int, since_id: int | None):
    """The request that fetches again from an incomplete run, unless it was made before."""
    cursor = None if since_id is None else str(since_id)
    details = json.dumps({"type": R.POSTS_JOB_TYPE, "newest_id": cursor, REPEATS: run}, separators=(",", ":"))

    def request(jobs: DataFrame) -> DataFrame:
        made = jobs.where((F.col("type") == R.POSTS_JOB_TYPE) & (J.json_int(J.parse(F.col("details")), REPEATS) == run))
        clock = jobs.agg(F.max(F.greatest("created_at", "updated_at"))).first()[0]
        wanted = jobs.sparkSession.createDataFrame(
            [] if made.head(1) else [("pending", R.POSTS_JOB_TYPE, details)], "status string, type string, details string")
        return R.new_jobs(jobs, wanted, ["type"], clock)
    return request


def search_run_audit(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Audit every landed search run, write the result as a new version of
    ``<out>/search_run_audit``, and queue a job that fetches again from the earliest incomplete
    run. With ``out_dir``, an audit that finds the same run incomplete queues nothing more."""
    out = (out_dir or output_root(spark)).rstrip("/")
    found = audited_runs(read_table(spark, base, "search_pages"), read_table(spark, base, "raw_posts").select("page_id", "id"))
    audit = files.write_and_read(found, f"{out}/search_run_audit")
    first = audit.where(~F.col("complete")).orderBy("first_at", "run_id").first()
    if first is not None:
        run_history(spark, base, out, shared=bool(out_dir)).record(_repeat(first["run_id"], first["since_id"]))
    return audit.select("run_id", "pages", "lost_pages", "miscounted_pages", "complete", "since_id")


SEARCH_RUN_AUDIT_SQL = f"""
WITH landed AS (SELECT page_id, count(DISTINCT id) AS posts, max({S.digit_id('id')}) AS newest FROM raw_posts GROUP BY page_id),
runs AS (SELECT run_id, count(*) AS pages, min(p.fetched_at) AS first_at, max(newest) AS newest,
  count(*) FILTER (WHERE next_token IS NOT NULL AND NOT EXISTS
    (SELECT 1 FROM search_pages q WHERE q.run_id = p.run_id AND q.request_token = p.next_token)) AS lost_pages,
  count(*) FILTER (WHERE result_count != coalesce(posts, 0)) AS miscounted_pages
  FROM search_pages p LEFT JOIN landed USING (page_id) GROUP BY run_id)
SELECT run_id, pages, lost_pages, miscounted_pages, lost_pages + miscounted_pages = 0 AS complete,
  CASE WHEN lost_pages + miscounted_pages > 0 THEN
    max(newest) OVER (ORDER BY first_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS since_id
FROM runs
"""
