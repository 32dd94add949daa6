"""Reports on a few made-up rows whose results are written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from postyard.plans import analytics, handles, posts
from tests.conftest import land


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 12, minute, tzinfo=dt.timezone.utc)


def rows(df) -> set[tuple]:
    """All values as text, so that times are compared in the session's time zone."""
    found = [tuple(r) for r in df.select([df[c].cast("string") for c in df.columns]).collect()]
    assert len(set(found)) == len(found)
    return set(found)


@pytest.fixture(scope="module")
def base(spark, scratch):
    base = f"{scratch}/expected-rows"
    post = lambda page, minute, id, author, created, text, to=None: {
        "page_id": page, "fetched_at": at(minute), "id": id, "author_id": author, "created_at": created,
        "text": text, "in_reply_to_user_id": to}
    land(spark, base, "raw_posts", [
        post(1, 1, "100", "7", "2024-03-01T10:59:59Z", "Bitcoin and btc", "8"),
        post(2, 2, "100", "7", "2024-03-01T10:59:59Z", "only SOLANA now", "8"),  # a later copy, edited
        post(2, 2, "101", "7", "2024-03-01T12:30:00+02:00", "name.eth, solana!", "8"),
        post(2, 2, "102", "9", "2024-03-01T11:00:00Z", "solanas and nft_ do not count, web3 does", "9"),
        post(3, 3, "103", "9", "yesterday", "nft", "8"),
        post(3, 3, "x104", "9", "2024-03-01T11:10:00Z", "polygon", "abc"),
        post(9, 3, "50", "7", "2024-03-01T11:20:00Z", "no term", None),
    ])
    land(spark, base, "search_pages", [{"page_id": 1, "run_id": 10, "fetched_at": at(1)},
                                       {"page_id": 2, "run_id": 20, "fetched_at": at(2)},
                                       {"page_id": 3, "run_id": 30, "fetched_at": at(3)}])
    job = lambda id, details, type="getTweets": {"id": id, "type": type, "status": "failed", "details": details,
                                                 "created_at": at(0), "updated_at": at(0), "uuid": str(id)}
    land(spark, base, "jobs", [
        job(10, '{"newest_id": "100"}'),           # a run does not start from its own cursor
        job(19, '{"newest_id": 101}'),
        job(20, '{"count": 5}'),                   # without a cursor, the one before it stays in force
        job(25, '{"newest_id": "999"}', "other"),
    ])
    land(spark, base, "handle_sources", [{"row_id": i, "handle": h} for i, h in enumerate(
        ["@Alice", "https://twitter.com/alice", "Twitter.com/ALICE", "bob_1", "carol", "abc", "Admin99", None, "dave"])])
    reply = lambda id, minute, data, errors: {
        "reply_id": id, "requested_at": at(minute),
        "data": [{"id": i, "username": name} for i, name in data], "errors": [{"value": e} for e in errors]}
    entry = lambda r: r | {"data": [tuple(d.get(c) for c in ENTRY) for d in r["data"]],
                           "errors": [(e["value"], None, None) for e in r["errors"]]}
    land(spark, base, "lookup_replies", [entry(r) for r in (
        reply(1, 1, [("5", "Alice")], ["BOB_1"]),
        reply(2, 2, [("6", "aLICE")], ["alice"]),  # the latest answer names the profile
        reply(3, 2, [], ["dave"]),
        reply(4, 1, [("8", "dave")], []))])        # found once counts more than a later error
    return base


ENTRY = ("id", "username", "name", "description", "location", "created_at", "url", "profile_image_url", "pinned_tweet_id",
         "protected", "verified", "entities", "public_metrics", "withheld")


def test_hourly_volume_of_terms(spark, base):
    assert rows(analytics.term_volume_hourly(spark, base)) == {
        ("solana", "2024-03-01 10:00:00", "2", "1"), (".eth", "2024-03-01 10:00:00", "1", "1"),
        ("web3", "2024-03-01 11:00:00", "1", "1"), ("polygon", "2024-03-01 11:00:00", "1", "1")}


def test_reply_edges_count_posts_once(spark, base):
    assert rows(analytics.reply_edges(spark, base)) == {
        ("7", "8", "2", "2024-03-01 10:30:00", "2024-03-01 10:59:59"),
        ("9", "9", "1", "2024-03-01 11:00:00", "2024-03-01 11:00:00"), ("9", "8", "1", None, None)}


def test_late_posts_stand_at_or_below_the_cursor_before_their_run(spark, base):
    assert rows(posts.late_posts(spark, base)) == {("2", "100", "20", "101"), ("2", "101", "20", "101")}


def test_each_name_is_found_failed_or_not_requested(spark, base):
    assert rows(handles.resolve_profiles(spark, base)) == {
        ("alice", "found", "6", "aLICE"), ("bob_1", "failed", None, None), ("carol", "not_requested", None, None),
        ("dave", "found", "8", "dave")}
