"""Document ids above 2^53 stay exact beside a null id, in every operator that names documents."""

from __future__ import annotations

import os

import pytest

from postyard.llm import decontamination, near_duplicates, packing, repeated_passages, secret_scan, token_files
from postyard.llm.tokens import vocabulary_path

LARGE = (1 << 60) + 1
SHARED = " ".join(f"word{i}" for i in range(120))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None, "without an id"), (LARGE, SHARED + " first"), (LARGE + 1, SHARED + " second"), (LARGE + 2, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)


def ids_of(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_every_id_is_returned(spark, scratch, docs):
    wanted = {None, LARGE, LARGE + 1, LARGE + 2}
    folder = os.path.join(scratch, "large-ids")
    token_files.write_token_files(docs, folder, vocabulary_path())
    assert ids_of(token_files.read_token_files(spark, folder)) == wanted
    assert ids_of(packing.pack(docs, vocabulary_path())) == wanted
    assert ids_of(secret_scan.secrets_report(docs)) == wanted
    benchmark = spark.createDataFrame([(1, SHARED)], "item_id bigint, text string")
    assert {r.doc_id for r in decontamination.contamination_report(docs, benchmark).where("contaminated").collect()} == {
        LARGE, LARGE + 1}


def test_near_duplicates_name_the_smallest_id(docs):
    classes = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {None: None, LARGE: LARGE, LARGE + 1: LARGE, LARGE + 2: LARGE + 2}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert ids_of(kept) == {None, LARGE, LARGE + 2}


def test_shared_passages_are_removed_from_all_documents(docs):
    removed = {r.doc_id: r.n_removed for r in repeated_passages.without_repeats(docs).collect()}
    assert removed == {None: 0, LARGE: len(SHARED) + 1, LARGE + 1: len(SHARED) + 1, LARGE + 2: 0}
