"""Distributed helpers checked against brute-force versions on rows built here."""

from __future__ import annotations

import random

from postyard.operators.chains import chain_positions
from postyard.operators.common import asof_previous
from postyard.operators.posts import load_condition
from postyard.operators.ranking import global_rank


def test_asof_previous_matches_brute_force(spark):
    rng = random.Random(3)
    right = [(k, rng.choice([None, k * 10])) for k in rng.sample(range(0, 400), 120)]
    left = [(k,) for k in [rng.randint(-5, 420) for _ in range(200)] + [r[0] for r in right[:20]]]
    rdf = spark.createDataFrame(right, "id bigint, v bigint")
    ldf = spark.createDataFrame(left, "k bigint")
    got = sorted((r["k"], r["prev"]) for r in
                 asof_previous(ldf, "k", rdf, "id", "v", "prev", bucket_width=16).collect())

    def brute(k):
        best = None
        for rk, rv in right:
            if rv is not None and rk < k and (best is None or rk > best[0]):
                best = (rk, rv)
        return None if best is None else best[1]

    assert got == sorted((k, brute(k)) for (k,) in left)


def test_global_rank_is_dense_and_ordered(spark):
    rng = random.Random(5)
    keys = list({"".join(rng.choice("ab_9z") for _ in range(rng.randint(1, 6))) for _ in range(700)})
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = sorted((r["rank"], r["k"]) for r in global_rank(df, ["k"], "rank", partitions=5).collect())
    assert got == list(enumerate(sorted(keys), start=1))


def test_global_rank_of_nothing(spark):
    df = spark.createDataFrame([], "k string")
    assert global_rank(df, ["k"], "rank").count() == 0


def test_chain_positions(spark):
    rows = [
        # run 1: three pages in order, chain ends with a NULL token
        (1, 1, None, "a"), (2, 1, "a", "b"), (3, 1, "b", None),
        # run 2: the chain stops at a token no page requested; page 6 is never reached
        (4, 2, None, "x"), (5, 2, "x", "y"), (6, 2, "zz", None),
        # run 3: a cycle back to the first token stops at the repeat
        (7, 3, None, "p"), (8, 3, "p", "q"), (9, 3, "q", "p"),
        # run 4: no first page at all
        (10, 4, "m", None),
        # run 5: two pages answer the same token; the smaller one is taken
        (11, 5, None, "t"), (13, 5, "t", None), (12, 5, "t", None),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, run_id bigint, request_token string, next_token string")
    got = {r["page_id"]: (r["position"], r["broken"]) for r in chain_positions(pages, 2).collect()}
    assert got == {1: (1, False), 2: (2, False), 3: (3, False),
                   4: (1, True), 5: (2, True), 6: (None, True),
                   7: (1, True), 8: (2, True), 9: (3, True),
                   10: (None, True),
                   11: (1, True), 12: (2, True), 13: (None, True)}


def test_lookup_in_batches_asks_every_key_once(spark):
    from postyard.operators.lookup import lookup_in_batches

    keys = [f"user{i:03d}" for i in range(250)]

    # A stand-in service made up for the test: even-numbered names exist.
    def fake_lookup(names):
        assert len(names) <= 100
        found = [{"id": n[4:], "username": n.upper()} for n in names if int(n[4:]) % 2 == 0]
        missing = [n for n in names if int(n[4:]) % 2 == 1]
        return found, missing

    df = spark.createDataFrame([(k,) for k in keys], "lookup_key string")
    rows = lookup_in_batches(df, fake_lookup).collect()
    assert sorted(r["lookup_key"] for r in rows) == keys
    assert {r["batch"] for r in rows} == {0, 1, 2}
    assert sum(r["error"] is not None for r in rows) == 125


def test_pick_per_key_matches_brute_force_with_a_hot_key(spark):
    from postyard.operators.common import pick_per_key

    rng = random.Random(11)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 300)}"
        rows.append((key, rng.randint(0, 50), rng.randint(0, 5), f"v{i}"))
    rows.append((None, 1, 1, "null-key"))
    df = spark.createDataFrame(rows, "id string, fetched_at int, page_id int, v string").repartition(7)
    best: dict = {}
    for key, f, p, v in rows:
        if key not in best or (f, p, v) > best[key]:
            best[key] = (f, p, v)
    got = {r["id"]: (r["fetched_at"], r["page_id"]) for r in
           pick_per_key(df, ["id"], ["fetched_at", "page_id"]).collect()}
    assert got == {k: (f, p) for k, (f, p, _) in best.items()}


def test_pending_within_capacity_matches_brute_force_either_join(spark):
    from postyard.operators.runs import DEFAULT_CAPACITY, pending_within_capacity

    rng = random.Random(5)
    rows = []
    for i in range(1, 1500):
        kind = "hot" if i % 3 else rng.choice(["a", "b", "c", None])
        status = rng.choice(["pending", "pending", "running", "success"])
        limit = {"hot": 700, "a": 3, "b": 0}.get(kind)
        details = None if limit is None else f'{{"maxRunning": {limit}}}'
        rows.append((i, kind, status, details))
    jobs = spark.createDataFrame(rows, "id bigint, type string, status string, details string") \
        .repartition(6)

    limits: dict = {}
    running: dict = {}
    for _, kind, status, details in rows:
        seen = limits.setdefault(kind, set())
        if details is not None:
            seen.add(int(details.split(":")[1].rstrip("}")))
        running[kind] = running.get(kind, 0) + (status == "running")
    expected = set()
    for kind, seen in limits.items():
        if kind is None:
            continue
        limit = min(seen) if seen else 0
        cap = DEFAULT_CAPACITY if limit == 0 else limit - running[kind]
        pending = sorted(r[0] for r in rows if r[1] == kind and r[2] == "pending")
        expected |= {(job_id, kind, n + 1) for n, job_id in enumerate(pending[:max(cap, 0)])}

    got = {(r["id"], r["type"], r["rank"]) for r in pending_within_capacity(jobs).collect()}
    assert got == expected


def test_follower_changes_matches_sql_at_larger_scale(spark):
    from postyard.plans.handles import FOLLOWER_CHANGES_SQL, follower_changes
    from tests.conftest import data_dir, duck, duck_rows, spark_rows

    base = data_dir("sf0.1")
    got = spark_rows(follower_changes(spark, base))
    assert got == duck_rows(duck(base), FOLLOWER_CHANGES_SQL)
    assert len(got) > 0


def test_append_new_rows_skips_stored_keys(spark, scratch):
    """Reruns add nothing; keys below the stored range, a NULL key and an empty
    batch are handled exactly, and the stored side is read from the smallest new key."""
    import os
    from postyard.sinks.files import append_new_rows
    path = os.path.join(scratch, "append-table")
    schema = "id bigint, v string"

    def stored():
        return sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=repr)

    append_new_rows(spark.createDataFrame([(5, "a"), (6, "b")], schema), path, "id")
    append_new_rows(spark.createDataFrame([(5, "a"), (6, "b")], schema), path, "id")
    assert stored() == [(5, "a"), (6, "b")]
    append_new_rows(spark.createDataFrame([(2, "c"), (6, "x"), (9, "d"), (None, "n")], schema), path, "id")
    assert stored() == sorted([(5, "a"), (6, "b"), (2, "c"), (9, "d"), (None, "n")], key=repr)
    append_new_rows(spark.createDataFrame([], schema), path, "id")
    assert len(stored()) == 5


def test_retweets_can_be_left_out_for_some_terms_only(spark):
    rows = [("1", "an nft", "retweeted"), ("2", "nft on solana", "retweeted"), ("3", "an nft", "quoted"),
            ("4", "solana", "retweeted"), ("5", "nothing", "quoted")]
    raw = spark.createDataFrame([(i, text, [(kind,)]) for i, text, kind in rows],
                                "id string, text string, referenced_tweets array<struct<type: string>>")
    taken = lambda **options: [r.id for r in raw.where(load_condition(None, **options)).orderBy("id").collect()]
    assert taken() == ["3"]
    assert taken(retweet_terms=("nft",)) == ["2", "3", "4"]
    assert taken(retweet_terms=()) == ["1", "2", "3", "4"]
