"""Batch and streaming jobs: what they write, and that reruns and restarts neither
lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile
from postyard.sinks import files
from postyard.sources.tables import read_table
from postyard.streaming import job_changes_stream as jcs
from tests.conftest import data_dir, spark_rows


def fresh(scratch, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def test_review_file_keeps_every_text_as_it_is(spark, scratch):
    texts = [None, "", "\\N", "null", "NULL", '""', '"', "a,b", " a ", "line\nbreak", "back\\slash\\", "\\", "null_fields", "#x"]
    rows = [(i, a, h, "empty") for i, (a, h) in enumerate((a, h) for a in texts for h in texts)]
    schema = "row_id bigint, address string, handle string, reason string"
    path = files.write_review_csv(spark.createDataFrame(rows, schema), fresh(scratch, "review"))
    assert sorted(map(tuple, files.read_review_csv(spark, path, schema).collect())) == rows


def test_job_changes_stream_equals_batch(spark, scratch):
    from postyard.plans import runs
    base = data_dir("odd")
    out = fresh(scratch, "changes")
    log, checkpoint = f"{out}/log", f"{out}/checkpoint"
    jcs.start_job_changes_stream(spark, base, log, checkpoint).awaitTermination()
    jcs.start_job_changes_stream(spark, base, log, checkpoint).awaitTermination()
    got = jcs.current_history(spark, read_table(spark, base, "jobs"), log)
    assert spark_rows(got) == spark_rows(runs.apply_job_updates(spark, base))
