"""Influence, cores, clusters and shared audiences against plain versions on small graphs."""

from __future__ import annotations

import random
import tempfile

import pytest

from postyard.operators import graphs
from postyard.operators.components import connected_components
from postyard.plans.audiences import audience_overlap, daily_audiences
from postyard.plans.directory import owner_clusters
from postyard.plans.networks import author_influence, reply_cores
from tests.conftest import land
from tests.test_plans import plan_of


@pytest.fixture(scope="module")
def pairs() -> list[tuple[int, int]]:
    """Links among 120 accounts, one of which half of all links lead to or from."""
    rng = random.Random(5)
    drawn = {(rng.randrange(120), rng.choice([0, rng.randrange(120)])) for _ in range(400)}
    drawn |= {(0, rng.randrange(120)) for _ in range(60)} | {(200, 201), (201, 202), (202, 200), (203, 204)}
    return sorted((a, b) for a, b in drawn if a != b)


def plain_influence(pairs) -> dict[int, float]:
    accounts = {a for pair in pairs for a in pair}
    answered = {a: sum(1 for r, _ in pairs if r == a) for a in accounts}
    value = dict.fromkeys(accounts, 0.15)
    for _ in range(200):
        new = dict.fromkeys(accounts, 0.15)
        for replier, author in pairs:
            new[author] += 0.85 * value[replier] / answered[replier]
        value = new
    return value


def test_influence_is_close_to_the_exact_solution(spark, pairs):
    want = plain_influence(pairs)
    found = {r.account: r for r in graphs.influence(spark.createDataFrame(pairs, "replier long, author long")).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[a].influence - v) <= 0.001 * v for a, v in want.items())
    assert {a: r.repliers for a, r in found.items()} == {a: sum(1 for _, to in pairs if to == a) for a in want}


def test_influence_collects_no_accounts_on_the_driver(spark, pairs):
    found = graphs.influence(spark.createDataFrame(pairs, "replier long, author long"))
    assert found.count() and "Broadcast" not in plan_of(found)


def test_core_numbers_equal_those_of_peeling(spark, pairs):
    near = {a: set() for pair in pairs for a in pair}
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    want, k, left = {}, 0, {a: set(n) for a, n in near.items()}
    while left:
        weakest = min(left, key=lambda a: len(left[a]))
        k = max(k, len(left[weakest]))
        want[weakest] = k
        for other in left.pop(weakest):
            left[other].discard(weakest)
    links = spark.createDataFrame(sorted({(min(p), max(p)) for p in pairs}), "a long, b long")
    assert {r.account: r.core for r in graphs.core_numbers(links).collect()} == want
    assert len(set(want.values())) > 2


def test_only_the_last_copy_of_a_reply_counts(spark, scratch):
    base = tempfile.mkdtemp(prefix="replies-", dir=scratch)
    rows = [("1", "7", "8", 1), ("1", "7", "9", 2), ("2", "7", "7", 1), ("3", "8", None, 1), ("4", "x", "9", 1),
            ("5", "07", "9", 1), ("6", "7", "99999999999999999999", 1)]
    land(spark, base, "raw_posts", [{"id": i, "author_id": a, "in_reply_to_user_id": to, "page_id": page} for i, a, to, page in rows])
    assert sorted(map(tuple, reply_cores(spark, base).collect())) == [(7, 1), (9, 1)]
    found = {r.author_id: (r.repliers, round(r.influence, 4)) for r in author_influence(spark, base).collect()}
    assert found == {7: (0, 0.15), 9: (1, 0.2775)}


def test_no_replies_give_no_rows(spark):
    none = spark.createDataFrame([], "replier long, author long")
    assert graphs.influence(none).collect() == []
    assert graphs.core_numbers(none.toDF("a", "b")).collect() == []


def test_components_of_a_long_chain_of_texts(spark):
    names = [f"n{i:03d}" for i in range(150)]
    edges = [*zip(names, names[1:]), ("x", "y"), ("y", "x"), ("z", "z")]
    random.Random(2).shuffle(edges)
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a string, b string")).collect()))
    assert found == dict.fromkeys(names, "n000") | {"x": "x", "y": "x"}


def test_clusters_join_addresses_over_accounts_of_both_tables(spark, scratch):
    base = tempfile.mkdtemp(prefix="owners-", dir=scratch)
    land(spark, base, "owner_claims", [
        {"claim_id": 1, "address": "0xB", "handle": "@Alice"}, {"claim_id": 2, "address": "0xa", "handle": "bobby"},
        {"claim_id": 3, "address": None, "handle": "carol"}, {"claim_id": 4, "address": "0xd", "handle": "no"},
        {"claim_id": 5, "address": "0xe", "handle": "carol"}, {"claim_id": 6, "address": "0xe", "handle": "carol"}])
    land(spark, base, "handle_sources", [{"row_id": 1, "address": "0xC", "handle": "https://ALICE"},
                                         {"row_id": 2, "address": "0xc", "handle": "BOBBY"}])
    found = sorted(map(tuple, owner_clusters(spark, base).collect()))
    assert found == [("0xa", "0xa", 3, 2), ("0xb", "0xa", 3, 2), ("0xc", "0xa", 3, 2), ("0xe", "0xe", 1, 1)]


def test_audiences_of_any_span_come_from_the_stored_days(spark, scratch):
    base = tempfile.mkdtemp(prefix="audiences-", dir=scratch)
    rng = random.Random(3)
    posts = [(i, rng.randrange(3000), rng.choice(["btc", "luna", "btc and luna", "nothing"]), rng.randrange(1, 6)) for i in range(8000)]
    land(spark, base, "raw_posts", [{"id": str(i), "author_id": str(a), "text": text, "created_at": f"2024-01-0{day}T10:00:00Z"}
                                    for i, a, text, day in posts])
    import datetime as dt
    stored = daily_audiences(spark, base)
    for first, last in ((1, 5), (2, 3)):
        btc, luna = ({a for _, a, text, day in posts if term in text and first <= day <= last} for term in ("btc", "luna"))
        rows = audience_overlap(stored, dt.date(2024, 1, first), dt.date(2024, 1, last)).collect()
        pair = next(r for r in rows if (r.term_a, r.term_b) == ("btc", "luna"))
        assert len(rows) == 66
        assert abs(pair.either_estimate - len(btc | luna)) <= 0.05 * len(btc | luna)
        assert abs(pair.shared_estimate - len(btc & luna)) <= 0.1 * len(btc | luna)
        silent = next(r for r in rows if (r.term_a, r.term_b) == ("0x", ".eth"))
        assert (silent.either_estimate, silent.shared_estimate) == (0, 0)
