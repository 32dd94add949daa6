"""Keep the posts table current from landed search results as they arrive.

Each micro-batch keeps the rows a load would take (digit id above the starting cursor,
a search term mentioned, not a retweet), reduces them to one row per id, cleans them
and appends them to the table folder ``batch=<id>``. The checkpoint makes a restart resume
where the last committed batch ended; a batch replayed after a crash is added again, and
readers see each post once.

The table is an upsert log read through ``read_posts_table``: per post id the copy
fetched last (then on the greatest page) wins, whatever order batches arrived in.
``compact_posts_table`` folds the log into one row per id as a new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postyard.operators import posts as P
from postyard.operators import runs as R
from postyard.operators.common import latest_copy
from postyard.session import checkpoint_root, new_run_id, output_root
from postyard.sinks import files
from postyard.sources.tables import read_stream, read_table


def _upsert_batch(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = P.clean_posts(latest_copy(batch), keep=("fetched_at", "page_id"))
        cleaned.write.mode("append").parquet(f"{table_dir}/batch={batch_id}")
    return write


def start_posts_stream(spark: SparkSession, base: str, table_dir: str, checkpoint_dir: str,
                       cursor: int | None = None, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    stream = read_stream(spark, base, "raw_posts", max_files_per_trigger)
    picked = stream.where(P.load_condition(cursor))
    writer = (picked.writeStream.foreachBatch(_upsert_batch(table_dir))
                    .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_posts_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current posts: one row per id from the upsert log."""
    log = spark.read.parquet(table_dir)
    return latest_copy(log).select(*P.POST_COLUMNS)


def compact_posts_table(spark: SparkSession, table_dir: str, snapshot_dir: str) -> str:
    """Write the current posts as a new snapshot version, ordered by id."""
    return files.replace_table(read_posts_table(spark, table_dir), snapshot_dir, sort_by=["id"],
                               range_partition=True)


def posts_stream(spark: SparkSession, base: str, out_dir: str | None = None,
                 checkpoint_dir: str | None = None) -> DataFrame:
    """Run the stream over everything landed under ``base`` (starting cursor: the saved
    posts cursor) and return the current posts table. With ``out_dir``, a later call
    continues that folder's table from where it stopped, with the cursor it started from."""
    run = "current" if out_dir else new_run_id()
    out = (out_dir or output_root(spark)).rstrip("/")
    table_dir = f"{out}/posts_stream/{run}"
    if not checkpoint_dir:
        checkpoint_dir = f"{out}/checkpoints/posts_stream" if out_dir else f"{checkpoint_root(spark)}/posts_stream/{run}"
    start_dir = f"{out}/posts_stream_start/{run}"
    if not files.has_table(spark, start_dir):
        start = R.saved_cursor(read_table(spark, base, "jobs"))
        spark.createDataFrame([(start,)], "cursor bigint").write.mode("append").parquet(start_dir)
    cursor = spark.read.parquet(start_dir).first()[0]
    query = start_posts_stream(spark, base, table_dir, checkpoint_dir, cursor)
    query.awaitTermination()
    if not files.path_exists(spark, table_dir):
        schema = P.clean_posts(read_table(spark, base, "raw_posts")).schema
        return spark.createDataFrame([], schema)
    return read_posts_table(spark, table_dir)
