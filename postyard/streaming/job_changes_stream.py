"""Apply run-history changes as they arrive.

Each micro-batch of changes is written, de-duplicated, to the change log folder
``batch=<id>`` (a replayed batch is added again). The current history folds
the whole log onto the stored runs by ``seq``, so a change arriving after a
higher-seq change of the same job overrides nothing and repeats change nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postyard.operators import runs as R
from postyard.session import checkpoint_root, new_run_id, output_root
from postyard.sinks import files
from postyard.sources.tables import JOB_CHANGES, read_stream, read_table


def _log_batch(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates().write.mode("append").parquet(f"{log_dir}/batch={batch_id}")
    return write


def start_job_changes_stream(spark: SparkSession, base: str, log_dir: str, checkpoint_dir: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None):
    stream = read_stream(spark, base, "job_changes", max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(_log_batch(log_dir))
                    .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_history(spark: SparkSession, jobs: DataFrame, log_dir: str) -> DataFrame:
    if not files.path_exists(spark, log_dir):
        return jobs.select(*R.JOB_COLUMNS)
    changes = spark.read.schema(JOB_CHANGES).parquet(log_dir)
    return R.apply_job_updates(jobs, changes)


def job_changes_stream(spark: SparkSession, base: str, out_dir: str | None = None,
                       checkpoint_dir: str | None = None) -> DataFrame:
    """Stream every landed change onto the landed run history; return the result. With
    ``out_dir``, a later call continues that folder's change log."""
    run = "current" if out_dir else new_run_id()
    out = (out_dir or output_root(spark)).rstrip("/")
    log_dir = f"{out}/job_changes_log/{run}"
    if not checkpoint_dir:
        checkpoint_dir = f"{out}/checkpoints/job_changes_stream" if out_dir else f"{checkpoint_root(spark)}/job_changes_stream/{run}"
    start_job_changes_stream(spark, base, log_dir, checkpoint_dir).awaitTermination()
    return current_history(spark, read_table(spark, base, "jobs"), log_dir)
