"""Packing: documents laid end to end and cut into sequences of a fixed length.

The first pass tokenizes each partition and stores the ids with their position in it.
Prefix sums over the partitions' totals (one number each) then give every document its
place in the whole stream, and the second pass cuts the stream at multiples of the
sequence length. No row is shuffled, and only the last sequence needs padding.

Every piece is a boundary record: which ids of which document lie where in which
sequence. Null texts count as empty and hold just the end id; repeated rows are packed as
often as they occur; an empty table gives no pieces."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.llm.corpus import id_columns, ids_in, read_corpus, slices
from postyard.llm.tokens import WordTokenizer, vocabulary_path
from postyard.session import cut_lineage

END_ID = 2
SEQUENCE_LENGTH = 4096

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                "sequence_id bigint, offset bigint")


def tokenized_partitions(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each document's ids (little-endian, ``width`` bytes each), its partition and the
    number of ids before it there."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer.load(tokenizer_path)
        end, at = np.array([end_id], tokenizer.dtype), 0
        for rows in slices(batches):
            ids = [np.append(x, end) for x in tokenizer.encode(rows["text"])]
            sizes = np.array([len(x) for x in ids], dtype=np.int64)
            yield pd.DataFrame({
                "part": TaskContext.get().partitionId(), "at": at + np.cumsum(sizes) - sizes,
                "n_ids": sizes, "width": end.itemsize, "doc_id": ids_in(rows),
                "ids": [x.tobytes() for x in ids]})
            at += int(sizes.sum())

    return docs.select(*id_columns(), "text").mapInPandas(
        encode, "part int, at bigint, n_ids bigint, width int, doc_id bigint, ids binary")


def pack(docs: DataFrame, tokenizer_path: str, sequence_length: int = SEQUENCE_LENGTH,
         end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text): doc_id, start (ids of the document before the
    piece), length, ids_crc32 (of the piece's ids as little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id, offset in the sequence and, unless ``with_ids`` is
    off, the ids."""
    spark = docs.sparkSession
    stored = cut_lineage(tokenized_partitions(docs, tokenizer_path, end_id))
    totals = sorted(stored.groupBy("part").agg(F.sum("n_ids")).collect())  # one row per partition
    before = np.cumsum([0, *(n for _, n in totals)]).tolist()
    starts = spark.createDataFrame([(p, b) for (p, _), b in zip(totals, before)], "part int, before bigint")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches):
            pieces = []
            for row in rows.itertuples():
                ids = np.frombuffer(row.ids, f"<u{row.width}").astype("<u4")
                first = row.before + row.at
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(first + start, sequence_length)
                    part = ids[start:start + sequence_length - offset]
                    pieces.append((row.doc_id, row.no_id, start, len(part), zlib.crc32(part), len(ids), sequence, offset,
                                   *([part.astype(np.int32)] if with_ids else [])))
                    start += len(part)
            out = pd.DataFrame(pieces, columns=["doc_id", "no_id", *names[1:]])
            yield out.assign(doc_id=ids_in(out))[names]

    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    names = [c.split()[0] for c in schema.split(", ")]
    placed = stored.join(F.broadcast(starts), "part")
    return placed.select(*id_columns(), "at", "before", "width", "ids").mapInPandas(cut, schema)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boundary records of all documents packed into sequences of 4,096 ids."""
    return pack(read_corpus(spark, base_dir, "documents"), vocabulary_path(), with_ids=False)
