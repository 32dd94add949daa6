"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postyard.functions import json as J
from postyard.functions.html import extract_label
from postyard.functions.ids import above_cursor, digit_id
from postyard.functions.text import matched_terms, mentions_any_term, strip_non_ascii
from postyard.functions.times import parse_iso_utc

HANDLE_CASES = [
    ("alice", "alice", None), ("@alice", "alice", None), ("www.bob_1", "bob_1", None),
    ("Twitter.com/carol", "carol", None), ("www.Twitter.com/@dave", "dave", None),
    ("https://frank", "frank", None), ("https://www.grace", "grace", None),
    ("http://heidi", "heidi", None), ("@/.:ivan", "ivan", None),
    ("twitterdev", "twitterdev", None), ("a23456789012345", "a23456789012345", None),
    ("https://twitter.com/erin", "twitter.com/erin", "charset"),
    ("https://Twitter.com/erin", "Twitter.com/erin", "reserved"),
    ("http://www.mike", "www.mike", "charset"), ("/@judy", "@judy", "charset"),
    ("@@karl", "@karl", "charset"), ("zoë_1", "zoë_1", "charset"),
    (" alice", " alice", "charset"), ("alice\n", "alice\n", "charset"), ("alice\r", "alice\r", "charset"),
    ("TwitterDev", "TwitterDev", "reserved"), ("SysAdmin", "SysAdmin", "reserved"),
    ("abc", "abc", "length"), ("a234567890123456", "a234567890123456", "length"),
    ("", "", "empty"), ("@", "", "empty"), (":", "", "empty"), ("https://", "", "empty"),
    (None, None, "empty"),
]


def strip_prefixes_one_by_one(handle):
    if handle is None:
        return None
    for prefix in ("www.", "Twitter.com/", "https://www.", "https://", "http://", "@", "/", ".", ":"):
        if handle.startswith(prefix):
            handle = handle[len(prefix):]
    return handle


TERM_CASES = [
    ("btc café🚀", ["btc"]), ("BITCOIN", ["bitcoin"]), ("alice.eth", [".eth"]), ("lunar", []),
    ("0xabc", []), ("bitcoins", []), ("café btc", ["btc"]), ("btcé", ["btc"]),
    ("x.ETH and 0x", ["0x", ".eth"]), ("etherscan ethereum", ["ethereum", "etherscan"]),
    ("nft_", []), ("_nft", []), ("web3.eth", [".eth", "web3"]), ("terra/luna", ["luna", "terra"]),
    (None, []), ("", []), ("Polygon\nSOLANA", ["solana", "polygon"]), ("x.ethereum", ["ethereum"]),
]


def test_term_matching(spark):
    df = spark.createDataFrame([(t,) for t, _ in TERM_CASES], "text string")
    rows = df.select("text", matched_terms(F.col("text")).alias("m"),
                     mentions_any_term(F.col("text")).alias("any")).collect()
    got = {r["text"]: (r["m"], r["any"]) for r in rows}
    order = ["0x", ".eth", "ethereum", "bitcoin", "btc", "etherscan", "web3", "solana", "luna",
             "terra", "polygon", "nft"]
    for text, terms in TERM_CASES:
        expected = sorted(terms, key=order.index)
        assert got[text] == (expected, bool(expected)), text


def test_strip_non_ascii_and_json(spark):
    rows = [("btc café🚀 日本", '{"tag": "café", "k":"\\u00e9x\\\\u00e9", "n" : 1}')]
    df = spark.createDataFrame(rows, "t string, j string")
    r = df.select(strip_non_ascii(F.col("t")).alias("t"),
                  J.compact_json(J.json_strip_non_ascii(F.col("j"))).alias("j")).first()
    assert r["t"] == "btc caf "
    assert r["j"] == '{"tag":"caf","k":"x\\\\u00e9","n":1}'


def test_ids_and_times(spark):
    df = spark.createDataFrame([("1545000000000000001", "2022-07-07T12:00:01.000Z"),
                                ("123\n", "2022-06-01T06:02:54.015+00:00"),
                                ("99999999999999999999", "2022-02-30T00:00:00Z"),
                                ("12a", "2022-06-01T06:02:54"), (None, None), ("", "not a date")],
                               "i string, t string")
    rows = df.select(digit_id(F.col("i")).alias("i"), parse_iso_utc(F.col("t")).alias("t")).collect()
    assert [r["i"] for r in rows] == [1545000000000000001, None, None, None, None, None]
    ts = [r["t"] for r in rows]
    assert ts[0] == dt.datetime(2022, 7, 7, 12, 0, 1)
    assert ts[1] == dt.datetime(2022, 6, 1, 6, 2, 54, 15000)
    assert ts[2:] == [None, None, None, None]


CURSOR_IDS = ["1535498004117585920", "1535498004117585921", "1535498004117585919",
              "01535498004117585921", "0999999999999999999", "999999999999999999",
              "9223372036854775807", "9223372036854775808", "9999999999999999999",
              "1535498004117585921 ", "15354980041175859210", "2", "0", "", "abc",
              "1e18", "-1535498004117585921", "1000000000000000000", None]


@pytest.mark.parametrize("cursor", [None, 0, 5000, 999_999_999_999_999_999, 10 ** 18,
                                    1535498004117585920, 2 ** 63 - 1])
def test_above_cursor_equals_numeric_test(spark, cursor):
    def numeric(i):
        ok = i is not None and 1 <= len(i) <= 19 and i.isascii() and i.isdigit() and int(i) < 2 ** 63
        return ok and (cursor is None or int(i) > cursor)
    ids = CURSOR_IDS + [f"{n:019d}" for n in (10 ** 17, 5 * 10 ** 17)] + ["0000000000000005001"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"] for r in df.where(above_cursor(F.col("id"), cursor)).collect()}
    assert got == {i for i in ids if numeric(i)}


def test_json_typed_fields(spark):
    df = spark.createDataFrame([
        ('{"maxRunning":45,"newest_id":"1545000000000000001"}',),
        ('{"maxRunning":"8","newest_id":1545000000000000002}',),
        ('{"maxRunning":2.5,"newest_id":"12a"}',), ('{"maxRunning":null}',),
        ('{"maxRunning":99999999999}',), ('{"type":"x"',), (None,), ("[1]",)], "d string")
    v = J.parse(F.col("d"))
    rows = df.select(J.json_int(v, "maxRunning", "int").alias("m"),
                     J.json_digits_or_int(v, "newest_id").alias("c"),
                     J.is_json_object(F.col("d")).alias("o")).collect()
    assert [r["m"] for r in rows] == [45, None, None, None, None, None, None, None]
    assert [r["c"] for r in rows] == [1545000000000000001, 1545000000000000002] + [None] * 6
    assert [r["o"] for r in rows] == [True] * 5 + [False] * 3


L = "Public Name Tag (viewable by anyone)"

HTML_CASES = [
    (f'<span data-original-title="{L}">Fund</span>', "Fund"),
    (f'<span title="{L}">One</span><span title="{L}">Two</span>', "One"),
    (f'<span title="{L}">Low</span><span data-original-title="{L}">High</span>', "High"),
    (f'<span title="{L}">A <span>&amp;</span> B</span>', "A & B"),
    (f'<span data-original-title="{L}"></span><span title="{L}">Unused</span>', None),
    (f'<div title="{L}">No</div><!-- <span title="{L}">No</span> -->', None),
    (f'<script>var s = \'<span title="{L}">No</span>\';</script>', None),
    (f'<span title="Public Name Tag (viewable by anyone)"> spaced </span>', " spaced "),
    (f'<SPAN TITLE="Public&#32;Name Tag (viewable by anyone)">Ref</SPAN>', "Ref"),
    ("", None), (None, None),
]


@pytest.mark.parametrize("html,label", HTML_CASES)
def test_extract_label(html, label):
    assert extract_label(html) == label


def test_name_tag_column(spark):
    from postyard.functions.html import name_tag
    df = spark.createDataFrame([(h,) for h, _ in HTML_CASES], "html string")
    got = [r[0] for r in df.select(name_tag(F.col("html"))).collect()]
    expected = [(lab if lab is not None else "none") if h else None for h, lab in HTML_CASES]
    assert got == expected
