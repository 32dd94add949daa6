"""Repeated passages: bytes of strings of at least a given length that occur twice.

A byte is repeated when some string of LENGTH bytes that covers it also starts anywhere
else, in another document or the same one. Comparing every start of such a string with all
others would mean one row per byte, so starts are compared in runs:

1. Each text picks anchors by content: of every LENGTH-byte string, the part of ANCHOR
   bytes with the smallest hash. Equal strings pick the same anchor at the same place, so
   only strings around equal anchors can be equal. All strings that share one anchor in a
   text form a run.
2. If a run's whole stretch of text occurs twice, all its strings are repeated. If its
   anchor occurs once, or always in the same stretch, nothing is left to find.
3. Runs that agree in the anchor but differ in the stretch around it, as at both ends of a
   copied passage, are cut into shorter runs and compared again, down to single strings.

Every comparison is a count per hash, which Spark combines before the shuffle: a passage
in a third of all documents costs each task one row. Null texts count as empty. Equal rows
are copies of each other. A row is recognised by its id and a hash of its text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.llm.corpus import id_columns, ids_in, read_corpus
from postyard.llm.shingles import mixed
from postyard.session import cut_lineage

LENGTH = 400
RUN_WIDTHS = (16, 1)
# Hashes or runs (at most 40 bytes each) sent to every task; more are joined with a shuffle.
MAX_BROADCAST_ROWS = 500_000
_CHUNK = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones((2, _CHUNK + 4 * LENGTH), np.uint64)
_POWERS[0, 1:], _POWERS[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
_POWERS = np.multiply.accumulate(_POWERS, axis=1)
_BYTES = mixed(np.arange(300, 556, dtype=np.uint64))

RUNS = "doc_id bigint, text_key bigint, anchor bigint, lo bigint, hi bigint, inner bigint, outer bigint"


class _Hasher:
    """Hashes of any stretches of a bounded piece of text."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _POWERS[0, :len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * _POWERS[1, start])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    found, reach = values, 1
    while 2 * reach <= width:
        found, reach = np.minimum(found[:-reach], found[reach:]), 2 * reach
    count = len(values) - width + 1
    return np.minimum(found[:count], found[width - reach:width - reach + count])


def anchored_runs(data: np.ndarray, length: int, chunk: int = _CHUNK) -> np.ndarray:
    """Runs of a text: anchor, first and last start of a string, hash of the anchor, hash
    of the stretch. One row per run, as signed integers. Long texts are read in chunks,
    which may split a run but not change an anchor."""
    size, out = length // 3, [np.zeros((0, 5), np.int64)]
    for at in range(0, len(data) - length + 1, chunk):
        hashed = _Hasher(part := data[at:at + chunk + length - 1])
        starts = np.arange(len(part) - size + 1)
        grams = hashed(starts, starts + size)
        low = np.uint64(0xFFFFFFFF)
        chosen = (_smallest(grams & ~low | starts.astype(np.uint64), length - size + 1) & low).astype(np.int64)
        cuts = np.flatnonzero(np.diff(chosen)) + 1
        lo, hi = np.append(0, cuts), np.append(cuts, len(chosen)) - 1
        anchor = chosen[lo]
        outer = mixed(hashed(lo, hi + length) + (anchor - lo).astype(np.uint64))
        out.append(np.column_stack([anchor + at, lo + at, hi + at, grams[anchor].view(np.int64), outer.view(np.int64)]))
    return np.concatenate(out)


def cut_run(data: np.ndarray, anchor: int, lo: int, hi: int, width: int, length: int) -> np.ndarray:
    """The run's strings in runs of ``width`` starts, counted back from the anchor. The
    inner hash is of what all strings of a full run share, so it is the same for every
    run that can hold an equal string; the outer hash is of the stretch this run covers."""
    hashed, number = _Hasher(data[lo:hi + length]), np.arange((anchor - hi) // width, (anchor - lo) // width + 1)
    last, first = anchor - number * width, anchor - number * width - width + 1
    start, end = np.maximum(first, lo), np.minimum(last, hi)
    name = mixed(number.astype(np.uint64) + np.uint64(width << 32))
    inner = mixed(hashed(last - lo, first + length - lo) + name) if width > 1 else None
    outer = mixed(hashed(start - lo, end + length - lo) + name + (anchor - start).astype(np.uint64))
    return np.column_stack([np.full(len(number), anchor), start, end, (outer if inner is None else inner).view(np.int64),
                            outer.view(np.int64)])


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _sent(df: DataFrame, rows: Column | None = None) -> DataFrame:
    """``df`` (a stored table), marked for broadcast if it is small. ``rows`` says how many
    rows each row counts for."""
    held = df.agg(F.sum(F.lit(1) if rows is None else rows)).first()[0] or 0
    return F.broadcast(df) if held <= MAX_BROADCAST_ROWS else df


def _with_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """``texts`` joined with the ``runs`` of each row, gathered in one array."""
    gathered = cut_lineage(runs.groupBy(F.col("doc_id").alias("run_id"), F.col("text_key").alias("run_key"))
                               .agg(F.collect_set(F.struct("anchor", "lo", "hi")).alias("runs")))
    same = texts["doc_id"].eqNullSafe(gathered["run_id"]) & (texts["text_key"] == gathered["run_key"])
    return texts.join(_sent(gathered, F.size("runs")), same, how).drop("run_id", "run_key")


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, text_key, anchor, lo, hi): starts lo to hi of strings that occur again."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def table(rows: pd.DataFrame, found: list[np.ndarray]) -> pd.DataFrame:
        values = np.concatenate([np.zeros((0, 5), np.int64), *found])
        at = np.repeat(np.arange(len(rows)), [len(f) for f in found])
        out = pd.DataFrame(values, columns=["anchor", "lo", "hi", "inner", "outer"])
        out.insert(0, "doc_id", ids_in(rows)[at])
        out.insert(1, "text_key", rows["text_key"].array[at])
        return out

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield table(rows, [anchored_runs(_bytes(t), length) for t in rows["text"]])

    def shorter(width: int):
        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                found = []
                for text, runs in zip(rows["text"], rows["runs"]):
                    data = _bytes(text)
                    found.append(np.concatenate([cut_run(data, r["anchor"], r["lo"], r["hi"], width, length) for r in runs]))
                yield table(rows, found)
        return cut

    repeated, runs = [], texts.select(*id_columns(), "text", "text_key").mapInPandas(first, RUNS)
    for width in (*RUN_WIDTHS, None):
        runs = cut_lineage(runs)
        shared = cut_lineage(runs.groupBy("inner").agg(
            F.count(F.lit(1)).alias("n"), (F.min("outer") != F.max("outer")).alias("differ")).where("n > 1"))
        runs = cut_lineage(runs.join(_sent(shared.drop("n")), "inner"))
        classes = cut_lineage(runs.groupBy("inner", "outer").agg(
            F.count(F.lit(1)).alias("n"), F.first("differ").alias("differ"),
            F.min(F.struct("doc_id", "text_key", "anchor", "lo", "hi")).alias("run")))
        again = cut_lineage(classes.where("n > 1").select("inner", "outer"))
        repeated.append(runs.join(_sent(again), ["inner", "outer"], "left_semi")
                            .select("doc_id", "text_key", "anchor", "lo", "hi"))
        if width:
            # One run stands for all that are equal to it.
            open_runs = classes.where("differ").select("run.*")
            runs = (_with_runs(texts, open_runs, "inner").select(*id_columns(), "text", "text_key", "runs")
                    .mapInPandas(shorter(width), RUNS))
    return reduce(DataFrame.unionByName, repeated)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_bytes, n_removed, n_spans (maximal removed
    stretches), the bytes that remain and their sha-256."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text, runs in zip(rows["text"], rows["runs"]):
                data = _bytes(text)
                change = np.zeros(len(data) + 1, np.int32)
                for run in runs if runs is not None else ():
                    change[run["lo"]] += 1
                    change[run["hi"] + length] -= 1
                removed = np.cumsum(change[:-1]) > 0
                kept = data[~removed].tobytes()
                spans = int(np.count_nonzero(np.diff(np.append(False, removed).astype(np.int8)) == 1))
                out.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            table = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            yield table.assign(doc_id=ids_in(rows))

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return _with_runs(texts, repeated_runs(docs, length), "left").select(*id_columns(), "text", "runs").mapInPandas(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again."""
    return without_repeats(read_corpus(spark, base_dir, "documents")).drop("kept")
