"""Threads, histories and catch-up loads on small rows with the results written by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from postyard.operators.chains import thread_roots
from postyard.operators.ranking import greatest_before
from postyard.plans.catch_up import load_responses, posts_catch_up
from postyard.plans.directory import profile_history
from tests.conftest import land

T0 = dt.datetime(2024, 1, 1)


def at(hour: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hour)


@pytest.fixture
def out(scratch):
    return tempfile.mkdtemp(prefix="accounts-", dir=scratch)


def test_threads_of_any_depth_and_loops(spark):
    chain = [(f"c{i}", f"c{i - 1}") for i in range(1, 41)]
    loop = [("x", "y"), ("y", "z"), ("z", "x"), ("tail", "x"), ("self", "self")]
    rows = spark.createDataFrame([*chain, *loop, ("a", "gone"), ("c0", None)], "id string, parent string")
    found = {r.id: (r.root_id, r.steps) for r in thread_roots(rows).collect()}
    assert found == {f"c{i}": ("c0", i) for i in range(1, 41)} | {"a": ("gone", 1)}


def test_greatest_value_of_earlier_rows(spark):
    values = [None, 3, 1, None, 7, 2, 7, 9, None, 4]
    df = spark.createDataFrame(list(enumerate(values)), "at int, value int")
    found = [r.top for r in greatest_before(df, ["at"], "value", "top").orderBy("at").collect()]
    assert found == [None, None, 3, 3, 3, 7, 7, 7, 9, 9]


def test_profile_returning_to_earlier_values_gets_a_new_version(spark, out):
    base = f"{out}/landed"

    def reply(number: int, *profiles: tuple) -> dict:
        data = [{"id": i, "username": "u", "name": n, "url": u} for i, n, u in profiles]
        return {"reply_id": number, "requested_at": at(number), "data": data}

    def history() -> list[tuple]:
        rows = profile_history(spark, base, out_dir=out).collect()
        return sorted((r.profile_id, r.version, r.name, r.valid_from, r.valid_to) for r in rows)

    land(spark, base, "lookup_replies", [reply(1, ("1", "A", None)), reply(2, ("1", "A", None), ("2", "C", None)),
                                         reply(3, ("1", "B", None), (None, "D", None)), reply(4, ("1", "A", None))])
    first = [("1", 1, "A", at(1), at(3)), ("1", 2, "B", at(3), at(4)), ("1", 3, "A", at(4), None), ("2", 1, "C", at(2), None)]
    assert history() == first
    assert history() == first
    land(spark, base, "lookup_replies", [reply(5, ("2", "C", "changed"))])
    assert history() == [*first[:3], ("2", 1, "C", at(2), at(5)), ("2", 2, "C", at(5), None)]


def test_catch_up_goes_on_from_the_saved_cursor(spark, out):
    base = f"{out}/landed"

    def post(page: int, number: int, text: str, kind: str | None = None) -> dict:
        return {"page_id": page, "fetched_at": at(page), "id": str(number), "author_id": "1", "text": text,
                "referenced_tweets": kind and [{"type": kind, "id": "1"}]}

    def account() -> list[tuple]:
        return sorted(map(tuple, posts_catch_up(spark, base, out_dir=out).select(
            "run_id", "start_cursor", "end_cursor", "fetched", "loaded").collect()))

    land(spark, base, "search_pages", [{"page_id": p, "run_id": r, "fetched_at": at(p)} for p, r in ((1, 20), (2, 10), (3, 30))])
    land(spark, base, "raw_posts", [
        post(1, 5, "btc"), post(1, 7, "nothing"), post(1, 7, "nothing"), post(1, 8, "my nft", "retweeted"),
        post(2, 8, "btc"), post(2, 9, "nft and btc", "retweeted"), post(2, 6, "btc")])
    first = [(10, 8, 9, 1, 1), (20, None, 8, 3, 1), (30, 9, 9, 0, 0)]
    assert account() == first
    land(spark, base, "search_pages", [{"page_id": 4, "run_id": 40, "fetched_at": at(4)}])
    land(spark, base, "raw_posts", [post(4, 9, "btc"), post(4, 12, "solana")])
    assert account() == [*first, (40, 9, 12, 1, 1)]
    assert sorted(r.id for r in spark.read.parquet(f"{out}/posts").collect()) == [5, 9, 12]


def test_responses_without_fields_or_data(spark, out):
    # Made-up responses; the second and third lack most fields or all data.
    responses = [(1, at(1), '{"data":[{"id":"5","author_id":"7","text":"caf\\u00e9","geo":{"a": 1}}]}'),
                 (2, at(2), '{"data":[{"id":"6"},{"id":"no number"}]}'), (3, at(3), '{"meta":{"result_count":0}}')]
    df = spark.createDataFrame(responses, "page_id bigint, fetched_at timestamp, value string")
    found = load_responses(df, out_dir=out).orderBy("id").collect()
    assert [(r.id, r.author_id, r.text, r.geo, r.entities, r.referenced_tweets, r.possibly_sensitive) for r in found] == [
        (5, 7, "caf", '{"a":1}', "{}", [], True), (6, None, None, "{}", "{}", [], True)]
    assert spark.read.parquet(f"{out}/posts").count() == 2
