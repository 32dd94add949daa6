"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, and its result is written as a table before
the next stage starts. ``base_dir`` holds the ``documents``, ``labels`` and ``benchmark``
tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postyard.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from postyard.llm.decontamination import drop_contaminated
from postyard.llm.near_duplicates import drop_near_duplicates
from postyard.llm.packing import pack
from postyard.llm.quality import drop_poor_documents
from postyard.llm.secret_scan import redact_secrets
from postyard.llm.tokens import vocabulary_path
from postyard.session import cut_lineage


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_poor_documents(docs.select(*DOCUMENT_COLUMNS), read_corpus(spark, base_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), words=5)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), read_corpus(spark, base_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts by a marker."""
    return redact_secrets(docs.select(*DOCUMENT_COLUMNS))


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and cut them into sequences of 4,096 ids."""
    return pack(docs, vocabulary_path())


STAGES = [
    ("quality classifier", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret scan", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packed pieces of all documents that pass the stages."""
    docs = read_corpus(spark, base_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
