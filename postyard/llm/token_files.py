"""Token-id files: ids packed into the fewest bits that hold the vocabulary.

A token table is a Parquet folder of blocks. A block holds the ids of consecutive whole
documents, bit-packed without gaps, next to the documents' ids and their offsets, so one
block is enough to read any of its documents and numpy unpacks it in a few vector steps.
Blocks carry the smallest and largest document id they hold: a filter on those columns
reaches the Parquet scan, which gives random access.

Documents lie in ascending ``doc_id`` order. Range partitions ("shards") are written
independently; a shard's position in the whole sequence follows from the id counts of the
shards before it, which are read back from the block headers.

Null texts count as empty and hold just the end id. Null ids come first; documents of
equal id are kept side by side, ordered by a hash of their text."""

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
from postyard.session import new_run_id, output_root

END_ID = 2
BLOCK_IDS = 1 << 18

BLOCK_SCHEMA = ("shard int, block int, first_doc bigint, last_doc bigint, shard_start bigint, "
                "n_ids bigint, bits int, doc_ids array<bigint>, offsets array<bigint>, packed binary")


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as consecutive little-endian fields of ``bits`` bits."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    fields = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(fields[:, :bits], bitorder="little").tobytes()


def unpack_bits(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Fields ``start`` to ``stop`` of a packed block, without touching the others."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}")[start:stop].astype("<u4")
    at = np.arange(start, stop, dtype=np.int64) * bits
    data = np.frombuffer(packed + bytes(8), np.uint8)
    word = np.zeros(len(at), np.uint64)
    for k in range((bits + 14) // 8):
        word |= data[(at >> 3) + k].astype(np.uint64) << np.uint64(8 * k)
    return (word >> (at & 7).astype(np.uint64) & np.uint64((1 << bits) - 1)).astype("<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID,
                      block_ids: int = BLOCK_IDS) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them to ``folder`` in doc_id order. A
    block closes once it holds ``block_ids`` ids, so only a longer document exceeds it."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer.load(tokenizer_path)
        bits = max(tokenizer.vocabulary_size - 1, end_id).bit_length()
        end = np.array([end_id], tokenizer.dtype)
        shard, block, start, held = TaskContext.get().partitionId(), 0, 0, 0
        names: list = []
        parts: list[np.ndarray] = []

        def closed() -> pd.DataFrame:
            offsets = np.cumsum([0, *map(len, parts)])
            known = [n for n in names if n is not None]
            return pd.DataFrame([{
                "shard": shard, "block": block, "first_doc": min(known, default=None),
                "last_doc": max(known, default=None), "shard_start": start, "n_ids": held, "bits": bits,
                "doc_ids": names, "offsets": offsets, "packed": pack_bits(np.concatenate(parts), bits)}])

        for rows in slices(batches):
            for name, ids in zip(ids_in(rows), tokenizer.encode(rows["text"])):
                names.append(None if name is pd.NA else int(name))
                parts.append(np.append(ids, end))
                held += len(parts[-1])
                if held >= block_ids:
                    yield closed()
                    block, start, held, names, parts = block + 1, start + held, 0, [], []
        if parts:
            yield closed()

    # The hash deals rows that share an id, or have none, to several tasks.
    order = ["doc_id", F.xxhash64("text"), "text"]
    (docs.select("doc_id", "text").repartitionByRange(*order[:2]).sortWithinPartitions(*order)
         .select(*id_columns(), "text").mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it in the whole table),
    n_tokens, ids_crc32 (over the ids as little-endian unsigned 32-bit integers) and,
    unless ``with_ids`` is off, the ids."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack_bits(row.packed, row.bits, 0, row.n_ids)
                spans = list(zip(row.offsets[:-1], row.offsets[1:]))
                out = {"shard": row.shard, "doc_id": pd.arrays.IntegerArray(
                           np.array(row.doc_ids, np.int64), np.array(row.no_ids, bool)),
                       "start": row.shard_start + np.asarray(row.offsets[:-1]),
                       "n_tokens": np.diff(row.offsets),
                       "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in spans]}
                if with_ids:
                    out["ids"] = [ids[a:b].astype(np.int32) for a, b in spans]
                yield pd.DataFrame(out)

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    # One row per range partition of the write: read on the driver, sent back as a small table.
    sizes = sorted(blocks.groupBy("shard").agg(F.sum("n_ids")).collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    starts = spark.createDataFrame([(s, b) for (s, _), b in zip(sizes, before)], "shard int, before bigint")
    columns = "shard int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    named = blocks.withColumns({"doc_ids": F.transform("doc_ids", lambda i: F.coalesce(i, F.lit(0))),
                                "no_ids": F.transform("doc_ids", F.isnull)})
    rows = named.mapInPandas(documents, columns + (", ids array<int>" if with_ids else ""))
    return (rows.join(F.broadcast(starts), "shard")
                .withColumn("start", F.col("start") + F.col("before")).drop("shard", "before"))


def token_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token files of all documents and describe every document read back."""
    folder = f"{output_root(spark)}/token_files/{new_run_id()}"
    write_token_files(read_corpus(spark, base_dir, "documents"), folder, vocabulary_path())
    return read_token_files(spark, folder, with_ids=False)
