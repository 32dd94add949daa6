"""Cuts against plain ones, and exact round trips."""

from __future__ import annotations

import random
import re

import pytest

from postyard.llm import fill_in_middle as M

SCHEMA = "doc_id long, text string, output string, _other int"


@pytest.mark.parametrize("unit", [None, r"\s*\S+", "[ab]+"])
@pytest.mark.parametrize("size", [0, 1, 5, 4095, 4096, 4097, 30_000])
def test_every_cut_lies_where_a_unit_ends(unit, size):
    rng = random.Random(size)
    text = "".join(rng.choices("ab é漢𝕏\n", k=size))
    index = M.CutIndex(text.encode(), unit)
    starts = [m.start() for m in re.finditer(unit or "(?s).", text)]
    assert index.units == len(starts)
    ends = [0, *starts[1:], len(text)] if starts else [0]
    for n in {0, 1, len(starts) // 3, len(starts) // 2, len(starts) - 1, len(starts)} & set(range(len(starts) + 1)):
        taken, characters = index.cut(n)
        assert characters == ends[n]
        assert text.encode()[:taken].decode() == text[:ends[n]]


def test_texts_are_rearranged_and_come_back(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abc é漢𝕏\n", k=rng.randrange(40))) for _ in range(300)]
    texts += ["", None, "a <S> b", "<P><M>", "x", "long 漢字 " * 40_000]
    rows = [(i, t, "old", i) for i, t in enumerate(texts)] + [(None, "no id", "", 0), (2 ** 60 + 1, "far id", "", 0)] + [(3, texts[3], "", 3)] * 2
    made = M.fill_in_middle(spark.createDataFrame(rows, SCHEMA), plain_percent=20, suffix_first_percent=50)
    found = made.select("*", M.restored(made.output, made.form).alias("back")).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in found) == sorted((r[0] or -1, r[1] or "") for r in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = r.text or ""
        assert r.back == text and r.n_units == len(text)
        if r.form == "plain":
            assert (r.output, r.prefix_chars, r.middle_chars) == (text, None, None)
            continue
        p, m, s = text[:r.prefix_chars], text[r.prefix_chars:r.prefix_chars + r.middle_chars], text[r.prefix_chars + r.middle_chars:]
        assert r.output == (f"<P>{p}<S>{s}<M>{m}" if r.form == "psm" else f"<S>{s}<P>{p}<M>{m}")
    assert all(r.form == "plain" for r in found if not r.text or re.search("<[PSM]>", r.text))


def test_no_documents(spark):
    assert M.fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
