"""Keep the hourly volume of each search term current from landed posts as they arrive.

Every micro-batch adds two small sets of rows to the output folder, each in ``batch=<id>``:

* ``first_copies``: what counts of each post id of the batch: when and where it landed, its
  hour and its terms. Of copies the one that landed first counts, whichever was read first.
* ``volumes``: new totals of the terms and hours that the batch changed. Readers take the
  latest total of each.

Posts are never dropped for being late, so there is no watermark; how late they landed is
counted instead. A batch is worked out from earlier batches alone, so one that is replayed
after a crash writes the same totals again, which changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.functions.text import matched_terms
from postyard.functions.times import parse_iso_utc
from postyard.operators.common import pick_per_key
from postyard.plans import sqlparts as S
from postyard.session import checkpoint_root, new_run_id, output_root
from postyard.sinks import files
from postyard.sources.tables import read_stream

FIRST_COPIES = "id string, fetched_at timestamp, page_id bigint, hour timestamp, terms array<string>, batch int"
VOLUMES = "term string, hour timestamp, on_time bigint, late bigint, batch int"

# Hours after the end of an hour within which its posts must land to be on time.
GRACE_HOURS = 6.0


def _first_copies(posts: DataFrame) -> DataFrame:
    return pick_per_key(posts, ["id"], ["fetched_at", "page_id"], latest=False)


def _read_before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    if not files.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch") < batch_id)


def current_volumes(log: DataFrame) -> DataFrame:
    """Latest totals per term and hour."""
    return pick_per_key(log, ["term", "hour"], ["batch"]).select("term", "hour", "on_time", "late")


def _counted(copies: DataFrame, sign: int, grace_hours: float) -> DataFrame:
    """Per term and hour, how many posts the copies add (or take away)."""
    waited = F.unix_micros("fetched_at") - F.unix_micros("hour")
    on_time = waited <= F.lit(int((1 + grace_hours) * 3600 * 1_000_000))
    return copies.where("hour is not null").select(F.explode("terms").alias("term"), "hour", on_time.alias("ok")).groupBy(
        "term", "hour").agg((F.count_if("ok") * sign).alias("on_time"), (F.count_if(~F.col("ok")) * sign).alias("late"))


def _update_volumes(out: str, grace_hours: float):
    copies_dir, volumes_dir = f"{out}/first_copies", f"{out}/volumes"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour = F.date_trunc("hour", parse_iso_utc(F.col("created_at")))
        small = batch.where("id is not null").select("id", "fetched_at", "page_id", hour.alias("hour"),
                                                     matched_terms(F.col("text")).alias("terms"))
        _first_copies(small).write.mode("append").parquet(f"{copies_dir}/batch={batch_id}")
        written = _first_copies(spark.read.parquet(f"{copies_dir}/batch={batch_id}"))

        # Ids grow with time, so the smallest id of the batch spares reading old row groups.
        lowest = written.agg(F.min("id")).first()[0]
        earlier = _read_before(spark, copies_dir, FIRST_COPIES, batch_id)
        known = _first_copies(earlier.where(F.col("id") >= F.lit(lowest)).drop("batch").join(written, "id", "left_semi"))
        both = written.select("id", F.struct(*[c for c in written.columns if c != "id"]).alias("new")).join(
            known.select("id", F.struct(*[c for c in written.columns if c != "id"]).alias("old")), "id", "left")
        landed = [F.struct(f"{side}.fetched_at", f"{side}.page_id") for side in ("new", "old")]
        changed = both.where(F.col("old").isNull() | (landed[0] < landed[1]))
        delta = _counted(changed.select("new.*"), 1, grace_hours).unionByName(
            _counted(changed.where("old is not null").select("old.*"), -1, grace_hours)).groupBy("term", "hour").agg(
            F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
        before = current_volumes(_read_before(spark, volumes_dir, VOLUMES, batch_id)).selectExpr(
            "term", "hour", "on_time old_on_time", "late old_late")
        totals = delta.join(before, ["term", "hour"], "left").select(
            "term", "hour", (F.col("on_time") + F.coalesce("old_on_time", F.lit(0))).alias("on_time"),
            (F.col("late") + F.coalesce("old_late", F.lit(0))).alias("late"))
        totals.write.mode("append").parquet(f"{volumes_dir}/batch={batch_id}")

    return update


def start_term_volume_stream(spark: SparkSession, base: str, out: str, checkpoint_dir: str, grace_hours: float = GRACE_HOURS,
                             available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream; with ``available_now`` it reads what has landed and stops."""
    stream = read_stream(spark, base, "raw_posts", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_update_volumes(out, grace_hours)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_volumes(spark: SparkSession, out: str) -> DataFrame:
    """The stored volume table: posts on time and late per term and hour."""
    path = f"{out}/volumes"
    log = spark.read.schema(VOLUMES).parquet(path) if files.path_exists(spark, path) else spark.createDataFrame([], VOLUMES)
    return current_volumes(log).where("on_time + late > 0")


def term_volume_stream(spark: SparkSession, base: str, out_dir: str | None = None, checkpoint_dir: str | None = None,
                       grace_hours: float = GRACE_HOURS) -> DataFrame:
    """Stream everything landed under ``base`` into the volume table and return it. With
    ``out_dir``, a later call goes on from where the last one stopped."""
    run = "current" if out_dir else new_run_id()
    root = (out_dir or output_root(spark)).rstrip("/")
    out = f"{root}/term_volume_stream/{run}"
    if not checkpoint_dir:
        checkpoint_dir = f"{root}/checkpoints/term_volume_stream" if out_dir else \
            f"{checkpoint_root(spark)}/term_volume_stream/{run}"
    start_term_volume_stream(spark, base, out, checkpoint_dir, grace_hours).awaitTermination()
    return read_volumes(spark, out)


TERM_VOLUME_SQL = f"""
WITH posts AS (SELECT * FROM raw_posts WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, page_id) = 1),
hits AS (SELECT date_trunc('hour', {S.iso_utc('created_at')}) AS hour, fetched_at::TIMESTAMPTZ AS fetched_at,
  unnest({S.matched_terms()}) AS term FROM posts)
SELECT term, hour, count(*) FILTER (WHERE fetched_at <= hour + INTERVAL 7 HOUR) AS on_time,
  count(*) FILTER (WHERE fetched_at > hour + INTERVAL 7 HOUR) AS late
FROM hits WHERE hour IS NOT NULL GROUP BY ALL
"""
