"""Readers of the corpus tables and small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Rows that a Python worker handles at once, whatever the size of the batches it is sent.
SLICE_ROWS = 200


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The corpus table ``name`` (documents, labels, pages, benchmark, embeddings)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    plain = F.octet_length(text) == F.char_length(text)  # ``lower`` is much faster, and right for ASCII
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def id_columns() -> list[Column]:
    """``doc_id`` for Python workers, as ``doc_id`` and ``no_id``, neither ever null. A null
    among whole numbers would make pandas turn them all into inexact ones."""
    return [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc_id"), F.isnull("doc_id").alias("no_id")]


def ids_in(rows: pd.DataFrame) -> pd.arrays.IntegerArray:
    """The document ids that ``id_columns`` took apart, nulls included."""
    return pd.arrays.IntegerArray(np.array(rows["doc_id"], np.int64), np.array(rows["no_id"], bool))


def slices(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, a few hundred at a time, so that results stay small."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.iloc[at:at + SLICE_ROWS]
