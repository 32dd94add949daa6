"""Licence scans on notices in odd surroundings, and names against a plain search."""

from __future__ import annotations

import random

from postyard.llm.license_scan import NOTICES, PHRASES, license_report

SCHEMA = "doc_id long, text string, words string, hits int"


def report(spark, texts: dict) -> dict:
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in texts.items()], SCHEMA)
    return {r.doc_id: r for r in license_report(docs).collect()}


def test_every_notice_is_found_within_other_text(spark):
    texts = {i: f"filler text of the file {text}. More of the same" for i, (_, text, _) in enumerate(NOTICES)}
    found = report(spark, texts)
    for i, (label, _, _) in enumerate(NOTICES):
        assert label in found[i].labels.split(","), label
        assert found[i].score == 1


def test_notices_with_changed_words_and_without_key_phrases(spark):
    mit = next(text for label, text, _ in NOTICES if label == "mit")
    found = report(spark, {
        1: mit.replace("person", "human being"),
        2: mit.replace("free of charge", "for a fee"),
        3: "permission granted merchandise software restriction obtaining",
        4: "GNU\n*  General--Public License, version 3",
        5: "LICENSED under the Apache License, Version 2.0",
        6: "under the Apache License"})
    assert found[1].labels == "mit" and 0.5 < found[1].score < 1
    assert (found[2].labels, found[3].labels) == ("", "") and found[2].score == found[3].score == 0
    assert (found[4].base_labels, found[4].labels) == ("gpl", "gpl,gpl-3.0")
    assert (found[5].labels, found[5].score) == ("apache,apache-2.0", 1)
    assert (found[6].labels, found[6].score) == ("apache", 0.5)


def test_names_equal_those_of_a_plain_search(spark):
    rng = random.Random(9)
    words = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "é", "x"]
    texts = {i: " ".join(rng.choices(words, k=rng.randrange(60))) for i in range(200)}
    texts |= {900: None, 901: "", 902: "...", 2 ** 60 + 1: "mit license " * 20_000, None: "Mit License"}
    found = report(spark, texts)
    for i, text in texts.items():
        split = (text or "").lower().replace(".", "").split()
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(split))
                  if split[at:at + len(phrase.split())] == phrase.split()]
        at = [a for a, _ in places]
        assert tuple(found[i])[1:6] == (len(split), len(places), min(at, default=None), max(at, default=None),
                                        ",".join(sorted({label for _, label in places})))
        assert set(found[i].base_labels.split(",")) - {""} <= set(found[i].labels.split(","))


def test_no_documents(spark):
    assert license_report(spark.createDataFrame([], SCHEMA)).collect() == []
