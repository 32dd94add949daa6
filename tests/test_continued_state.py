"""Jobs that are called again with the same output folder go on from what they left there."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from postyard.functions.html import extract_label
from postyard.functions.json import is_json_object, parse
from postyard.sinks.files import append_new_rows
from postyard.streaming.job_changes_stream import job_changes_stream
from postyard.streaming.posts_stream import posts_stream

from .conftest import data_dir, spark_rows


@pytest.fixture
def out(scratch):
    return tempfile.mkdtemp(prefix="again-", dir=scratch)


@pytest.mark.parametrize("stream", [posts_stream, job_changes_stream])
def test_streams_keep_their_table(spark, out, stream):
    base = data_dir("sf0.001")
    first = spark_rows(stream(spark, base, out_dir=out))
    assert first and spark_rows(stream(spark, base, out_dir=out)) == first
    assert spark_rows(stream(spark, base)) == first


def test_append_after_a_failed_first_write(spark, out):
    os.makedirs(f"{out}/table/_temporary")
    append_new_rows(spark.range(3), f"{out}/table", "id")
    append_new_rows(spark.range(5), f"{out}/table", "id")
    assert sorted(r.id for r in spark.read.parquet(f"{out}/table").collect()) == [0, 1, 2, 3, 4]


def test_text_behind_a_json_value_makes_it_invalid(spark):
    # Made-up texts, most of them broken on purpose.
    valid = {'{"a":1}': True, ' {"a":{"b":[1]}} ': True, "{}": True, "[1]": False, "1": False}
    broken = ['{"a":1} x', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}],[1', '{"a":1},"b":2', "", '{"a"', "1 2"]
    df = spark.createDataFrame([(t,) for t in [*valid, *broken, None]], "text string")
    found = {r.text: (r.object, r.valid) for r in df.select(
        "text", is_json_object(df.text).alias("object"), parse(df.text).isNotNull().alias("valid")).collect()}
    assert found == {t: (o, True) for t, o in valid.items()} | {t: (False, False) for t in [*broken, None]}


@pytest.mark.parametrize("page, label", [
    ("<![foo[<p>{0}A</span>", "A"), ("<td>{0}A</td><td>B</td>", "A"), ("<div>{0}A<b>B</div>C", "AB"),
    ("{0}A<br>B</span>C", "AB"), ("{0}<span>A</span>B</span>C", "AB"), ("{0}A", "A"), ("{0}</span>{0}A</span>", None)])
def test_labels_on_malformed_pages(page, label):
    assert extract_label(page.format('<span title="Public Name Tag (viewable by anyone)">')) == label
