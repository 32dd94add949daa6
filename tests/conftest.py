"""Shared fixtures: one local Spark session, scratch folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql.types import StructType

from postyard.session import build_session
from postyard.sources.tables import SCHEMAS

TABLES = ("raw_posts", "search_pages", "jobs", "job_changes", "handle_sources", "lookup_replies",
          "addresses", "address_pages", "name_tags", "owner_claims")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="postyard-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", "postyard-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.postyard.output.dir": os.path.join(scratch, "out"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def land(spark, base: str, name: str, rows: list[dict]) -> None:
    """Add rows to a landed table; fields that are not given are NULL."""
    columns = StructType.fromDDL(SCHEMAS[name]).fieldNames()
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name]).write.mode("append") \
        .parquet(f"{base}/{name}.parquet")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int,)):
        return ("n", float(v)) if abs(v) < 2 ** 53 else ("i", v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return ("n", None) if math.isnan(f) else ("n", round(f, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if v is None:
        return ("z", None)
    return ("s", str(v))


def normalized_rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return normalized_rows(con.execute(sql).fetchall())
