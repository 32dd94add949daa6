"""Physical plans: pruning and pushdown reach the scan, cleaning stays in the JVM and in
one stage, and only the HTML parser evaluates Python."""

from __future__ import annotations

import re

import pytest

from postyard.plans import analytics, posts, tags
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_post_cleaning_is_one_jvm_stage(spark):
    plan = plan_of(posts.post_cleaning(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_keyword_filter_reads_only_needed_columns(spark):
    plan = plan_of(posts.keyword_filter(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<page_id:bigint,id:string,text:string>" in plan
    assert "EvalPython" not in plan


def test_address_range_pushes_bounds_to_the_scan(spark):
    plan = plan_of(tags.address_range_scan(spark, data_dir("sf0.001"), 10, 20))
    assert "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id,10), LessThanOrEqual(id,20)]" in plan


def test_only_tag_queries_run_python(spark):
    base = data_dir("sf0.001")
    assert "ArrowEvalPython" in plan_of(tags.extract_name_tags(spark, base))
    for df in (analytics.author_activity(spark, base), analytics.top_authors_by_term(spark, base),
               analytics.term_volume_hourly(spark, base)):
        assert "EvalPython" not in plan_of(df)


def test_top_authors_limits_rows_before_the_final_sort(spark):
    plan = plan_of(analytics.top_authors_by_term(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_building_the_tag_plan_runs_no_job(spark):
    base = data_dir("sf0.01")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("tag-plan", "building the tag plan")
    try:
        df = tags.tag_coverage_report(spark, base)
        assert tracker.getJobIdsForGroup("tag-plan") == []
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert "ArrowEvalPython" in plan_of(df)


MOVED = re.compile(r"\) (?:Exchange|Sort|\w*Aggregate)\b[^\n]*\nInput \[\d+\]: \[([^\]]*)\]")


@pytest.mark.parametrize("query", [
    analytics.term_volume_hourly, analytics.top_authors_by_term, analytics.hashtag_daily_counts,
    analytics.like_count_quantiles, analytics.author_activity, tags.tag_changes, tags.tag_coverage_report,
    tags.addresses_by_tag])
def test_long_fields_are_neither_sorted_nor_shuffled(spark, query):
    df = query(spark, data_dir("sf0.001"))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    moved = {name.split("#")[0].strip() for names in MOVED.findall(plan) for name in names.split(",")}
    assert "id" in moved or "address" in moved
    assert not moved & {"text", "entities", "public_metrics", "html"}
