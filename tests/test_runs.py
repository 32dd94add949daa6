"""Run-history operators on the three-run history used by the service's own tests,
plus capacity branches and change logs built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postyard.operators import runs as R

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def three_jobs(spark):
    details = '{{"type":"PYTEST_ONLY","start":27729000,"end":27729499,"maxRunning":{}}}'
    rows = [(1, "a" * 32, T0, T0, "pending", "PYTEST_ONLY", details.format(45)),
            (2, "b" * 32, T0, T0, "running", "PYTEST_ONLY", details.format(77)),
            (3, "c" * 32, T0, T0, "failed", "PYTEST_ONLY", details.format(23))]
    return spark.createDataFrame(rows, "id bigint, uuid string, created_at timestamp, "
                                       "updated_at timestamp, status string, type string, details string")


def test_payload_limits(spark):
    got = {r["id"]: r["max_running_limit"] for r in R.details_fields(three_jobs(spark)).collect()}
    assert got == {1: 45, 2: 77, 3: 23}


def test_summary(spark):
    r = R.job_summary(three_jobs(spark)).first()
    assert (r["max_id"], r["min_id"], r["count"], r["running"]) == (3, 1, 3, 1)


def test_summary_of_nothing(spark):
    r = R.job_summary(three_jobs(spark).limit(0)).first()
    assert (r["max_id"], r["min_id"], r["count"], r["running"]) == (None, None, 0, 0)


def test_backlog_capacity_and_selection(spark):
    jobs = three_jobs(spark)
    b = R.job_backlog(jobs).first()
    assert (b["max_running"], b["running"], b["pending"], b["total"]) == (23, 1, 1, 3)
    assert R.job_capacity(jobs).first()["capacity"] == 22
    assert [r["id"] for r in R.pending_within_capacity(jobs).collect()] == [1]
    assert R.latest_success(jobs).count() == 0


def test_status_update_of_job_two(spark):
    changes = spark.createDataFrame([(2, 1, T0 + dt.timedelta(minutes=5), "failed", None)],
                                    "id bigint, seq bigint, changed_at timestamp, status string, details string")
    got = {r["id"]: r["status"] for r in R.apply_status_updates(three_jobs(spark), changes).collect()}
    assert got == {1: "pending", 2: "failed", 3: "failed"}


def capacity_jobs(spark):
    rows = []
    i = 0

    def add(status, jtype, details):
        nonlocal i
        i += 1
        rows.append((i, f"{i:032x}", T0, T0, status, jtype, details))

    for _ in range(3):
        add("running", "spare", '{"maxRunning":5}')
    for _ in range(6):
        add("pending", "spare", '{"maxRunning":9}')
    for _ in range(4):
        add("running", "full", '{"maxRunning":2}')
    add("pending", "full", '{"maxRunning":2}')
    for _ in range(12):
        add("pending", "nolimit", '{"maxRunning":"8"}')
    add("running", "zero", '{"maxRunning":0}')
    add("pending", "zero", None)
    add("pending", None, '{"maxRunning":3}')
    return spark.createDataFrame(rows, "id bigint, uuid string, created_at timestamp, "
                                       "updated_at timestamp, status string, type string, details string")


def test_capacity_branches(spark):
    jobs = capacity_jobs(spark)
    caps = {r["type"]: r["capacity"] for r in R.job_capacity(jobs).collect()}
    assert caps == {"spare": 2, "full": -2, "nolimit": 10, "zero": 10, None: 3}
    picked = R.pending_within_capacity(jobs).collect()
    by_type = {}
    for r in picked:
        by_type.setdefault(r["type"], []).append((r["rank"], r["id"]))
    assert sorted(by_type) == ["nolimit", "spare", "zero"]
    assert [rank for rank, _ in sorted(by_type["spare"])] == [1, 2]
    assert len(by_type["nolimit"]) == 10
    spare_ids = [i for _, i in sorted(by_type["spare"])]
    assert spare_ids == [4, 5]


def test_saturation_uses_max_running_key(spark):
    rows = [(1, "x", T0, T0, "running", "a", '{"max_running":1}'),
            (2, "y", T0, T0, "running", "a", '{"max_running":"3"}'),
            (3, "z", T0, T0, "running", "b", None)]
    jobs = spark.createDataFrame(rows, "id bigint, uuid string, created_at timestamp, "
                                       "updated_at timestamp, status string, type string, details string")
    got = {r["type"]: (r["running"], r["limit"], r["saturated"]) for r in R.job_saturation(jobs).collect()}
    assert got == {"a": (2, 1, True), "b": (1, 10, False)}


def test_job_updates_order_independent(spark):
    jobs = three_jobs(spark)
    rows = [(1, 3, T0 + dt.timedelta(hours=3), None, '{"v":3}'),
            (1, 1, T0 + dt.timedelta(hours=1), "running", '{"v":1}'),
            (1, 2, T0 + dt.timedelta(hours=2), "success", None),
            (1, 2, T0 + dt.timedelta(hours=2), "success", None),
            (9, 1, T0, "failed", None)]
    schema = "id bigint, seq bigint, changed_at timestamp, status string, details string"
    merged = R.apply_job_updates(jobs, spark.createDataFrame(rows, schema))
    shuffled = R.apply_job_updates(jobs, spark.createDataFrame(list(reversed(rows)), schema))
    a = sorted(map(tuple, merged.collect()))
    assert a == sorted(map(tuple, shuffled.collect()))
    one = {r["id"]: r for r in merged.collect()}[1]
    assert (one["status"], one["details"], one["updated_at"]) == (
        "success", '{"v":3}', T0 + dt.timedelta(hours=3))
    assert merged.count() == 3


def test_payload_with_id(spark):
    df = spark.createDataFrame([(5, '{"type":"x","id":1,"o":{"b":2,"a":[1,2.5]},"s":"é"}'),
                                (6, '{"type":"y"}'), (7, "bad"), (8, None), (9, "[1]")],
                               "id bigint, details string")
    got = [r[0] for r in df.select(R.payload_with_id(F.col("details"), F.col("id"))).collect()]
    assert got == ['{"type":"x","id":5,"o":{"b":2,"a":[1,2.5]},"s":"é"}', '{"type":"y","id":6}',
                   '{"id":7}', '{"id":8}', '{"id":9}']


def test_insert_jobs(spark):
    jobs = three_jobs(spark)
    requests = spark.createDataFrame([("pending", "b", '{"type":"b"}'), ("pending", "a", '{"type":"a"}')],
                                     "status string, type string, details string")
    clock = T0 + dt.timedelta(days=1)
    out = R.insert_jobs(jobs, requests, ["type"], clock).collect()
    new = sorted((r["id"], r["type"]) for r in out if r["id"] > 3)
    assert new == [(4, "a"), (5, "b")]
    uuids = [r["uuid"] for r in out]
    assert len(set(uuids)) == len(uuids)
    assert all(len(u) == 32 for u in uuids)


def test_rank_within_matches_row_number(spark):
    from pyspark.sql import Window
    from postyard.operators.ranking import rank_within
    # One hot group with most rows, small groups, a NULL group and gaps in the order.
    rows = [("hot", i * 3) for i in range(500)] + [(f"g{i % 7}", i) for i in range(40)] \
        + [(None, 5), (None, 2)]
    df = spark.createDataFrame(rows, "grp string, k bigint")
    got = sorted((tuple(r) for r in rank_within(df, "grp", "k", "rank", partitions=6).collect()), key=repr)
    want = sorted((tuple(r) for r in df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("grp").orderBy("k"))).collect()), key=repr)
    assert got == want
