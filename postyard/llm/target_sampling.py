"""Importance resampling: draw the documents that look most like a target set.

Words are runs of ASCII letters and digits and of non-ASCII characters, with A to Z
lower-cased. Every run of up to ``longest`` words falls into one of a fixed number of buckets.
A bucket's gain says how much more common it is among the target texts than among all
documents; a document's weight is the mean gain of its runs, read from an array of gains.
Random noise that depends on the document id alone is added to the weights, so the highest
scores are a random draw in which each document's chance follows its weight.

The lowest score drawn is found without sorting all documents. A quantile sketch gives a
bracket around it; the exact number of scores above the bracket and inside it shows whether it
holds the cutoff, and widens it if not. Only the bracket is then put in order.

Null and empty texts have no words and weight 0. A null id draws the noise of the text ``null``
and comes first among ties. Repeated rows are drawn one by one. Other columns are not used."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.llm.corpus import id_columns, ids_in, read_corpus, slices
from postyard.operators.ranking import global_rank
from postyard.session import cut_lineage

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
SHARE_PERCENT = 10
SEED = "2024"

# Distinct runs whose buckets or gains a worker remembers; further ones are worked out anew.
_REMEMBERED = 300_000

# Half the width of the first bracket, as a share of all scores, and the sketch's accuracy.
_MARGIN = 0.005
_ACCURACY = 2_000

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class _Remembered(dict):
    """``value_of`` each bucket, by the run of words that falls into it."""

    def __init__(self, value_of):
        super().__init__()
        self.value_of = value_of

    def __missing__(self, run: bytes) -> int:
        value = self.value_of[zlib.crc32(run) % len(self.value_of)]
        if len(self) < _REMEMBERED:
            self[run] = value
        return value


def _runs(text: bytes | None, longest: int) -> list[bytes]:
    """All runs of one to ``longest`` words of a UTF-8 text, repeats included."""
    words = (text or b"").translate(_WORD_BYTES).split()
    longer = [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return words + longer


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket. Each task adds up its own first,
    and the driver receives one number per bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket_of, total = _Remembered(range(buckets)), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = np.fromiter(map(bucket_of.__getitem__, _runs(text, longest)), np.int64)
                total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    counts = np.zeros(buckets, np.int64)
    summed = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
    for row in summed.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most ``buckets`` rows
        counts[row.bucket] = row.n
    return counts


def bucket_gains(everything: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target and of all texts."""
    size, total, wanted = len(everything), int(everything.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float(t + 1) * (total + size) / (float(s + 1) * (wanted + size))))
                     for s, t in zip(everything.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gain_of = _Remembered(gains.tolist())
        for rows in slices(batches):
            sums, features, words = [], [], []
            for text in rows["text"]:
                runs = _runs(text, longest)
                sums.append(sum(map(gain_of.__getitem__, runs)) // max(len(runs), 1))
                features.append(len(runs))
                # n words have n + (n - 1) + ... runs, so short texts are told by their words alone.
                words.append(len(runs) if longest == 1 else len(_runs(text, 1)))
            yield pd.DataFrame({"doc_id": ids_in(rows), "n_words": words, "n_features": features, "weight": sums})

    return docs.select(*id_columns(), F.col("text").cast("binary").alias("text")).mapInPandas(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: str = SEED) -> Column:
    """Thousandths of a random number of the Gumbel distribution, fixed by the id and the seed."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("null")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000) * F.ln(-F.ln((drawn + 0.5) / 4294967296.0)))


def bracketed(scores: DataFrame, wanted: int, total: int) -> tuple[DataFrame, int]:
    """The rows of ``scores`` whose score lies in a bracket that holds the ``wanted``-th highest
    of all ``total``, and how many rows lie above it."""
    margin = _MARGIN
    while True:
        shares = [max(0.0, 1 - wanted / total - margin), min(1.0, 1 - wanted / total + margin)]
        low, high = scores.agg(F.percentile_approx("score", shares, _ACCURACY)).first()[0]
        if margin >= 1:
            low, high = scores.agg(F.min("score"), F.max("score")).first()
        inside = F.col("score").between(low, high)
        above, held = scores.agg(F.count_if(F.col("score") > high), F.count_if(inside)).first()
        if above < wanted <= above + held:
            return scores.where(inside), above
        margin *= 10


def draw_highest(scores: DataFrame, wanted: int, total: int) -> Column:
    """A condition on the rows of ``scores`` (score, doc_id, row) that exactly the ``wanted``
    highest meet. Ties go to the smaller ``doc_id``, then to the smaller ``row``, which must be
    unique. ``scores`` must be stored, since it is read several times."""
    if wanted <= 0:
        return F.lit(False)
    bracket, above = bracketed(scores, wanted, total)
    order = [(-F.col("score")).alias("down"), "doc_id", "row"]
    last = global_rank(bracket.select(*order), ["down", "doc_id", "row"], "place").where(
        F.col("place") == wanted - above).first()
    same_id = F.col("doc_id").eqNullSafe(F.lit(last.doc_id)) & (F.col("row") <= last.row)
    # Null ids come first.
    earlier_id = F.lit(False) if last.doc_id is None else F.col("doc_id").isNull() | (F.col("doc_id") < last.doc_id)
    return (F.col("score") > -last.down) | ((F.col("score") == -last.down) & (F.coalesce(earlier_id, F.lit(False)) | same_id))


def resampled(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS,
              longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: str = SEED) -> DataFrame:
    """Every document with its weight and score, and its rank among those drawn: the highest
    ``share_percent`` of the documents with at least ``min_words`` words. Others have no rank."""
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scores = weighted(docs, gains, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scores = cut_lineage(scores.withColumn("row", F.monotonically_increasing_id()))
    eligible = F.col("n_words") >= min_words
    total = scores.where(eligible).count()
    drawn = eligible & draw_highest(scores.where(eligible), share_percent * total // 100, total)
    ranked = global_rank(scores.where(drawn).withColumn("down", -F.col("score")), ["down", "doc_id", "row"], "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.col("rank").cast("bigint").alias("rank")).unionByName(
        scores.where(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, with those drawn that look most like the benchmark's texts."""
    return resampled(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
