"""Landed JSON envelopes, made up for the test, read back as rows."""

from __future__ import annotations

import json
import os
import tempfile

from postyard.sources.envelopes import handles_from_query, posts_from_pages, read_lines


def write_lines(lines, scratch):
    folder = tempfile.mkdtemp(prefix="envelopes-", dir=scratch)
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as fh:
        for line in lines:
            fh.write(line + "\n")
    return folder


def test_posts_from_pages(spark, scratch):
    pages = [
        json.dumps({"data": [{"id": "11", "text": "btc café", "entities": {"tag": "café", "z": 1},
                              "referenced_tweets": [{"type": "quoted", "id": "1"}]},
                             {"id": "10", "text": "nft"}],
                    "meta": {"newest_id": "11", "next_token": "t1"}}),
        json.dumps({"meta": {"result_count": 0}}),
    ]
    rows = posts_from_pages(read_lines(spark, write_lines(pages, scratch))).collect()
    assert sorted(r["id"] for r in rows) == ["10", "11"]
    first = [r for r in rows if r["id"] == "11"][0]
    assert first["text"] == "btc café"
    assert first["entities"] == '{"tag":"café","z":1}'
    assert first["page_newest_id"] == "11"


def test_handles_from_query(spark, scratch):
    lines = [json.dumps({"data": [{"address": "0xA", "handle": "@alice"},
                                  {"address": "0xB", "handle": None}]})]
    rows = handles_from_query(read_lines(spark, write_lines(lines, scratch))).collect()
    assert [(r["row_id"], r["address"], r["handle"]) for r in rows] == [(0, "0xA", "@alice"), (1, "0xB", None)]
