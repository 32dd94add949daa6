"""Generated inputs: Spark expressions against plain-Python statements of the rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from postyard.functions.text import SEARCH_TERMS, matched_terms

PIECES = ["www.", "Twitter.com/", "twitter.com/", "https://www.", "https://", "http://", "@", "/", ".",
          ":", "Admin", "Twitter", "bob", "_", "9", " ", "\n", "é", "ab", "Z"]

TERM_PIECES = list(SEARCH_TERMS) + ["BTC", "Nft", "X", "_", "a", "1", " ", ".", "é", "日", "\n", "s", "ETH"]

WORD = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_")


def python_rules(handle):
    if handle is None:
        return None, "empty"
    for prefix in ("www.", "Twitter.com/", "https://www.", "https://", "http://", "@", "/", ".", ":"):
        if handle.startswith(prefix):
            handle = handle[len(prefix):]
    if handle == "":
        return handle, "empty"
    if "Twitter" in handle or "Admin" in handle:
        return handle, "reserved"
    if any(c not in WORD for c in handle):
        return handle, "charset"
    if not 4 <= len(handle) <= 15:
        return handle, "length"
    return handle, None


def python_terms(text):
    if text is None:
        return []
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    found = []
    for term in SEARCH_TERMS:
        start = lowered.find(term)
        while start != -1:
            end = start + len(term)
            after_ok = end == len(text) or text[end] not in WORD
            before_ok = term.startswith(".") or start == 0 or text[start - 1] not in WORD
            if after_ok and before_ok:
                found.append(term)
                break
            start = lowered.find(term, start + 1)
    return found


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(TERM_PIECES), max_size=8).map("".join)),
                min_size=1, max_size=300))
def test_term_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", matched_terms(F.col("text")).alias("m")).collect()
    for r in rows:
        assert r["m"] == python_terms(texts[r["i"]]), texts[r["i"]]
