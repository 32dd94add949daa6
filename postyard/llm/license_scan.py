"""Licence scans: which licences a document names or carries the notice of.

Words are runs of ASCII letters and digits and of non-ASCII characters, with A to Z
lower-cased. A licence is found in two ways:

* by name, wherever the words of a phrase such as "mit license" stand next to each other;
* by notice. A notice is found through its rarest words, those that the fewest documents hold.
  Each of them that a document contains says where the notice would have to begin; a place on
  which two or more agree is a candidate. It counts if every key phrase of the notice stands
  near there, and is then compared with the notice word by word.

The notices are few and short, so their index goes into the expression itself and each
document is searched where it is read: no text is shuffled, and a source in which every
document holds a notice is no heavier than others.

Null and empty texts have no words and no licence. Repeated rows give equal results."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.llm.corpus import read_corpus
from postyard.llm.decontamination import words_of

# Names of licences, and the labels they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Wording of common licence notices: label, notice, key phrases it cannot do without.
NOTICES = [
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", ["general public license version 3"]),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", ["general public license version 2"]),
    ("gpl-3.0-or-later",
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
     "version.", ["gnu general public license", "either version 3 of the license", "any later version"]),
    ("lgpl",
     "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
     ["gnu lesser general public license"]),
    ("agpl",
     "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
     ["gnu affero general public license"]),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["apache license version 2 0"]),
    ("mit",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction",
     ["permission is hereby granted free of charge", "to deal in the software without restriction"]),
    ("mit", "Released under the MIT License", ["mit license"]),
    ("bsd",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met", ["redistribution and use in source and binary forms"]),
    ("isc",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted", ["with or without fee is hereby granted"]),
    ("mpl-2.0",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license v 2 0"]),
    ("cc-by-4.0", "Licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ["cc by sa 4 0"]),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ["cc by nc 4 0"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     ["creative commons attribution 4 0"]),
]

# Words of each notice that are looked up, and how many of them must agree on a place.
RARE_WORDS = 4
AGREEING = 2
# Words by which a key phrase may have moved, as texts leave out or add words.
SLACK = 5
# Score of a document that names a licence without the wording of a notice.
NAME_SCORE = 0.5

Notice = tuple[str, str, list[str]]


def _split(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def _texts(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def document_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """How many documents hold each of ``words`` (the few that the notices are made of)."""
    held = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), _texts(words))).alias("word"))
    return {r.word: r["count"] for r in held.groupBy("word").count().collect()}


def rare_places(notices: list[Notice], frequencies: dict[str, int], rare: int = RARE_WORDS) -> list[list[tuple[int, str]]]:
    """For each notice, the places and words of its ``rare`` rarest words (each where it stands
    first; ties by place)."""
    chosen = []
    for _, notice, _ in notices:
        words = _split(notice)
        first = {w: words.index(w) for w in words}
        ranked = sorted(first, key=lambda w: (frequencies.get(w, 0), first[w]))
        chosen.append(sorted((first[w], w) for w in ranked[:rare]))
    return chosen


def _places_of(hits: Column, word: str) -> Column:
    return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"])


def _named(words: Column, hits: Column, phrases: dict[str, str]) -> Column:
    """Places at which a licence is named, with its label."""
    def places(phrase: list[str], label: str) -> Column:
        whole = F.filter(_places_of(hits, phrase[0]), lambda at: F.slice(words, at + 1, len(phrase)) == _texts(phrase))
        return F.transform(whole, lambda at: F.struct(at.alias("at"), F.lit(label).alias("label")))
    return F.concat(*[places(_split(phrase), label) for phrase, label in phrases.items()])


def _shifted(places: Column, back: int) -> Column:
    return F.transform(places, lambda at: at - back)


def _noticed(words: Column, hits: Column, notice: Notice, rare: list[tuple[int, str]]) -> Column:
    """Label and share of words in place for every place at which ``notice`` stands."""
    label, text, keys = notice
    wanted = _split(text)
    starts = F.array_distinct(F.concat(*[_shifted(_places_of(hits, word), at) for at, word in rare]))

    def agree(start: Column) -> Column:
        agreeing = sum((F.coalesce((F.get(words, start + at) == w).cast("int"), F.lit(0)) for at, w in rare), F.lit(0))
        near = F.slice(words, F.greatest(start - SLACK, F.lit(0)) + 1, len(wanted) + 2 * SLACK)
        text_near = F.concat(F.lit(" "), F.array_join(near, " "), F.lit(" "))
        holds = agreeing >= min(AGREEING, len(rare))
        for key in keys:
            holds = holds & text_near.contains(f" {' '.join(_split(key))} ")
        return holds

    def share(start: Column) -> Column:
        here = F.zip_with(F.slice(words, F.greatest(start, F.lit(0)) + 1, len(wanted)), _texts(wanted),
                          lambda a, b: F.coalesce(a == b, F.lit(False)))
        return F.size(F.filter(here, lambda same: same)) / len(wanted)

    return F.transform(F.filter(starts, agree), lambda s: F.struct(F.lit(label).alias("label"), share(s).alias("share")))


def with_licenses(docs: DataFrame, notices: list[Notice] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """``doc_id, n_words, named, noticed`` of every document: the places (``at``, in words from 0)
    and labels of the licences it names, and the labels of the notices it carries, each with the
    share of the notice's words that stand in their place."""
    notices, phrases = notices or NOTICES, phrases or PHRASES
    vocabulary = sorted({w for _, text, _ in notices for w in _split(text)})
    places = rare_places(notices, document_frequencies(docs, vocabulary))
    looked_up = sorted({w for rare in places for _, w in rare} | {_split(p)[0] for p in phrases})
    split = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    at_words = F.transform("words", lambda w, i: F.when(w.isin(looked_up), F.struct(i.alias("at"), w.alias("word"))))
    hits = split.withColumn("hits", F.filter(at_words, lambda h: h.isNotNull()))
    words, found = F.col("words"), F.col("hits")
    noticed = F.concat(*[_noticed(words, found, n, rare) for n, rare in zip(notices, places)])
    none = F.size(found) == 0
    return hits.select(
        "doc_id", F.size(words).cast("bigint").alias("n_words"),
        F.when(none, None).otherwise(_named(words, found, phrases)).alias("named"),
        F.when(none, None).otherwise(noticed).alias("noticed"))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_report(docs: DataFrame, notices: list[Notice] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """One row per document: where it names licences first and last, how often, the labels of
    these and of all licences found, and a score. The score is 0 without a licence, 0.5 for a
    name alone, and rises to 1 with the share of a notice's words that stand in their place."""
    found = with_licenses(docs, notices, phrases)
    named = F.coalesce("named", F.array().cast("array<struct<at:int,label:string>>"))
    noticed = F.coalesce("noticed", F.array().cast("array<struct<label:string,share:double>>"))
    best = F.array_max(noticed["share"])
    score = F.when(best.isNotNull(), NAME_SCORE + (1 - NAME_SCORE) * best).when(F.size(named) > 0, NAME_SCORE).otherwise(0.0)
    return found.select(
        "doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"),
        F.array_min(named["at"]).cast("bigint").alias("first_word"), F.array_max(named["at"]).cast("bigint").alias("last_word"),
        _joined(named["label"]).alias("base_labels"), _joined(F.concat(named["label"], noticed["label"])).alias("labels"),
        score.alias("score"))


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences of all documents."""
    return license_report(read_corpus(spark, base_dir, "documents"))
