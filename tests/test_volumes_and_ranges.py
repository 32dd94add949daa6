"""Streamed volumes, sessions, open runs, covering ranges and suggestions on small rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from postyard.operators.ranges import with_covering_ranges
from postyard.operators.runs import concurrent_runs
from postyard.operators.spelling import closest_names
from postyard.plans.analytics import author_sessions
from postyard.plans.audits import search_run_audit
from postyard.streaming.term_volume_stream import (TERM_VOLUME_SQL, read_volumes, start_term_volume_stream,
                                                   term_volume_stream)
from tests.conftest import duck, duck_rows, land, spark_rows
from tests.test_plans import plan_of

T0 = dt.datetime(2024, 1, 1)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def copies(rng: random.Random, ids: range) -> list[dict]:
    """Posts delivered once to three times, whose copies differ in text, time and page."""
    return [{"id": str(10 ** 18 + i), "page_id": rng.randrange(4), "fetched_at": at(rng.randrange(900)),
             "text": rng.choice(["btc", "BTC luna", "nothing", "my.eth"]),
             "created_at": rng.choice(["2024-01-01T00:10:00Z", "2024-01-01T02:59:59+00:00", "", None])}
            for i in ids for _ in range(rng.randrange(1, 4))]


def duck_volumes(base: str) -> list:
    con = duck(base)
    con.execute(f"CREATE OR REPLACE VIEW raw_posts AS SELECT * FROM read_parquet('{base}/raw_posts.parquet/*.parquet')")
    return duck_rows(con, TERM_VOLUME_SQL)


def test_volumes_are_right_however_posts_are_cut_into_batches(spark, scratch):
    base, out = (tempfile.mkdtemp(prefix="volumes-", dir=scratch) for _ in range(2))
    rng = random.Random(4)
    rows = copies(rng, range(120))
    rng.shuffle(rows)
    for k in range(3):
        land(spark, base, "raw_posts", rows[k::6])
    start_term_volume_stream(spark, base, out, f"{out}/progress", max_files_per_trigger=2).awaitTermination()
    assert spark_rows(read_volumes(spark, out)) == duck_volumes(base)
    for k in range(3, 6):
        land(spark, base, "raw_posts", rows[k::6])
    start_term_volume_stream(spark, base, out, f"{out}/progress", max_files_per_trigger=2).awaitTermination()
    found = spark_rows(read_volumes(spark, out))
    assert found == duck_volumes(base) and len(found) == 6
    # A batch that is written again after a crash changes nothing.
    for part in ("first_copies", "volumes"):
        last = spark.read.parquet(f"{out}/{part}").agg(F.max("batch")).first()[0]
        spark.read.parquet(f"{out}/{part}/batch={last}").write.mode("append").parquet(f"{out}/{part}/batch={last}")
    assert spark_rows(read_volumes(spark, out)) == found


def test_volumes_go_on_in_a_folder(spark, scratch):
    base, out = (tempfile.mkdtemp(prefix="volumes-", dir=scratch) for _ in range(2))
    post = {"id": "5", "page_id": 2, "fetched_at": at(500), "text": "btc", "created_at": "2024-01-01T00:10:00Z"}
    land(spark, base, "raw_posts", [post])
    assert [(r.term, r.on_time, r.late) for r in term_volume_stream(spark, base, out).collect()] == [("btc", 0, 1)]
    land(spark, base, "raw_posts", [post | {"page_id": 1, "fetched_at": at(420), "text": "luna"}])
    assert [(r.term, r.on_time, r.late) for r in term_volume_stream(spark, base, out).collect()] == [("luna", 1, 0)]


def test_ranges_that_cover_points(spark):
    rng = random.Random(6)
    top = 2 ** 63 - 1
    ranges = [(rng.randrange(300), rng.randrange(300), rng.randrange(20)) for _ in range(150)]
    ranges += [(0, 299, 5)] * 40 + [(-top - 1, top, 1), (10, 10, 99), (7, top, 3)]
    points = [*range(-5, 310), -top - 1, top]
    want = {p: (sum(1 for a, b, _ in ranges if a <= p <= b), max((v for a, b, v in ranges if a <= p <= b), default=None))
            for p in points}
    found = with_covering_ranges(spark.createDataFrame([(p,) for p in points], "id long"), "id",
                                 spark.createDataFrame(ranges, "first long, last long, value int"))
    assert {r.id: (r.covers, r.top) for r in found.collect()} == want
    none = with_covering_ranges(spark.createDataFrame([(1,)], "id long"), "id",
                                spark.createDataFrame([(5, 4, 1)], "first long, last long, value int"))
    assert [tuple(r) for r in none.collect()] == [(1, 0, None)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_for_names_of_every_length(spark):
    rng = random.Random(7)

    def changed(name: str) -> str:
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(name) + 1)
            name = name[:i] + rng.choice(["", "a", "é", "𝕏"]) + name[i + rng.randrange(2):]
        return name

    known = {"".join(rng.choices("ab1é", k=size)) for size in (1, 2, 3, 5, 9, 15, 22, 23, 24, 25, 26, 27, 28, 60, 200) for _ in range(8)}
    known |= {f"user{i:02d}" for i in range(60)}
    missing = {changed(name) for name in sorted(known) for _ in range(3)} - known - {""}
    want = set()
    for name in missing:
        near = {k: edits(name, k) for k in known if abs(len(k) - len(name)) <= 2}
        best = min(near.values(), default=9)
        want |= {(name, k, d) for k, d in near.items() if d == best <= 2}
    found = closest_names(spark.createDataFrame([(n,) for n in sorted(missing)], "name string"),
                          spark.createDataFrame([(n,) for n in sorted(known)], "name string")).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert {len(name) > 24 for name, _, _ in want} == {True, False}


def test_keys_of_names_are_not_collected_on_the_driver(spark):
    missing, known = (spark.range(500).selectExpr(f"concat('{start}', id) name") for start in ("nme", "name"))
    found = closest_names(missing, known)
    assert found.where("name = 'nme7'").collect() == [("nme7", "name7", 1)]
    assert found.count() and "Broadcast" not in plan_of(found)


def test_farther_names_are_dropped_before_they_are_dealt_out(spark):
    missing, known = (spark.createDataFrame([(n,) for n in names], "name string")
                      for names in (["anna", "otto", "x"], ["anne", "hanna", "ann", "anders", "ohio", "annabe", "attn"]))
    found = closest_names(missing, known)
    assert {tuple(r) for r in found.collect()} == {("anna", "anne", 1), ("anna", "hanna", 1), ("anna", "ann", 1),
                                                 ("otto", "attn", 2), ("otto", "ohio", 2)}
    plan = plan_of(closest_names(missing, known))
    assert plan.index("WindowGroupLimit") < plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_sessions_end_after_a_pause_of_exactly_half_an_hour(spark, scratch):
    base = tempfile.mkdtemp(prefix="sessions-", dir=scratch)
    times = {"a": [0, 29.99, 59.98, 89.98, 1439, 1441, 1441], "b": [5, 35], "c": [None]}
    land(spark, base, "raw_posts", [
        {"id": f"{who}{i}", "author_id": who, "created_at": "never" if m is None else at(m).isoformat() + "Z"}
        for who, minutes in times.items() for i, m in enumerate(minutes)])
    found = sorted(map(tuple, author_sessions(spark, base).collect()))
    assert found == [("a", at(0), at(59.98), 3), ("a", at(89.98), at(89.98), 1), ("a", at(1439), at(1441), 3),
                     ("b", at(5), at(5), 1), ("b", at(35), at(35), 1)]


def test_most_runs_open_at_once(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["hot", "hot", "hot", "rare", None]), rng.choice(["success", "failed", "running", "pending"]),
             rng.randrange(60), rng.randrange(60)) for _ in range(400)] + [("never", "success", 5, 5), ("swap", "success", 1, 2),
                                                                           ("swap", "success", 2, 3)]
    want = {}
    for job_type in {r[0] for r in rows}:
        spans = [(a, 10 ** 6 if status == "running" else b) for t, status, a, b in rows if t == job_type and status != "pending"]
        most = max(((sum(1 for a, b in spans if a <= m < b), -m) for m in range(61)), default=(0, 0))
        if most[0]:
            want[job_type] = (most[0], at(-most[1]))
    jobs = spark.createDataFrame([(t, s, at(a), at(b)) for t, s, a, b in rows],
                                 "type string, status string, created_at timestamp, updated_at timestamp")
    assert {r.type: (r.max_open, r.first_at) for r in concurrent_runs(jobs).collect()} == want
