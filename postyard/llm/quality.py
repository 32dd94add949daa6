"""Quality classifier: logistic regression on hashed word n-grams.

Features are single words, pairs of neighbouring words, and runs of one to three word
forms. A form keeps a word's letter case and punctuation but not its letters, and says
whether the word repeats the one before, so that text is also judged on words that
training has never seen. All features are hashed into a fixed number of weights; a
feature's value is the square root of its share among the document's features.

Weights are learned with follow-the-regularised-leader updates. A bounded sample of
labelled documents is split over a few learners, each in its own task, and their weights
are averaged. Scoring is a sparse dot product per document.

Null and empty texts have the bias feature only and get its score. Labels that are null
or name no document are ignored; without any label every score is 0.5."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.llm.corpus import read_corpus
from postyard.llm.shingles import mixed

WEIGHTS = 1 << 18
# Labelled documents to learn from, in expectation; more labels are thinned by a hash.
TRAINING_DOCUMENTS = 20_000
LEARNERS = 4
PASSES = 3
ACCEPTED_SCORE = 0.3
HELD_OUT_FOLDS = 5

_MAX_WORDS = 300_000
_LETTERS_OR_DIGITS = re.compile(r"[^\W\d_]+|\d+")


def _kind(run: str) -> str:
    return "A" if run.isupper() else "a" if run.islower() else "0" if run.isdecimal() else "Aa"


def _form(word: str) -> str:
    """``Word,`` becomes ``Aa,`` and ``2024`` becomes ``0``."""
    return _kind(word) if word.isalpha() else _LETTERS_OR_DIGITS.sub(lambda run: _kind(run[0]), word)


class _Hashes(dict):
    """Hashes of each word and of its form, computed when the word is first met."""

    def __missing__(self, word: str) -> tuple[int, int]:
        found = zlib.crc32(word.lower().encode("utf-8", "surrogatepass")), zlib.crc32(_form(word).encode("utf-8", "surrogatepass"))
        if len(self) < _MAX_WORDS:
            self[word] = found
        return found


_known = _Hashes()


def forget_words() -> None:
    """Free the words met so far. Worker processes live on and do other work after a task."""
    _known.clear()


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of a text, below WEIGHTS, and their values. Number 0 is
    the bias."""
    words = (text or "").split()
    pairs = chain.from_iterable(map(_known.__getitem__, words))
    hashes = np.fromiter(pairs, np.uint64, 2 * len(words)).reshape(-1, 2).T.copy()
    word, form = hashes
    form[1:][word[1:] == word[:-1]] = 1
    parts, run = [np.zeros(0, np.uint64)], np.array([[1], [2]], np.uint64).repeat(len(words), axis=1)
    for n in range(min(3, len(words))):
        if n == 2:  # only forms are taken in threes
            run, hashes = run[1:], hashes[1:]
        run = mixed(run[:, :len(words) - n] * np.uint64(31) + hashes[:, n:])
        parts.append(run.ravel())
    found = np.append(np.concatenate(parts) % np.uint64(WEIGHTS), np.uint64(0)).astype(np.int32)
    numbers, counts = np.unique(found, return_counts=True)
    return numbers, np.sqrt(counts / len(found)).astype(np.float32)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], passes: int = PASSES, rate: float = 1.0,
                      smooth: float = 1.0, sparse: float = 0.02, ridge: float = 0.02) -> np.ndarray:
    """Weights after ``passes`` over the rows (feature numbers and values), one update per row. Only
    weights whose summed gradient exceeds ``sparse`` are non-zero."""
    pull, squares = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    order = np.random.default_rng(0)

    def weights(at) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) <= sparse, 0.0,
                        (np.sign(z) * sparse - z) / ((smooth + np.sqrt(squares[at])) / rate + ridge))

    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - labels[i]) * value
            pull[at] += gradient - (np.sqrt(squares[at] + gradient ** 2) - np.sqrt(squares[at])) / rate * w
            squares[at] += gradient ** 2
    return weights(slice(None))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that is never learned from."""
    name = F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")
    return F.crc32(name) % HELD_OUT_FOLDS == 0


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, quality) that are not held out."""
    usable = labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    share = min(1.0, documents / max(usable.count(), 1))
    million = 1_000_000
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(million)) < max(1, int(share * million))).select("doc_id", "quality")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"learner": batch["learner"], "quality": batch["quality"],
                                "numbers": [n for n, _ in found], "values": [v for _, v in found]})
        forget_words()

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        found = follow_the_leader(list(zip(rows["numbers"], rows["values"])), list(rows["quality"]))
        return pd.DataFrame({"weights": [found.astype(np.float32).tobytes()]})

    # The sample is bounded by ``documents``, so it is sent to the documents.
    picked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(LEARNERS)).cast("int").alias("learner"),
        F.col("quality").cast("int").alias("quality"), "text")
    learned = (picked.mapInPandas(read, "learner int, quality int, numbers array<int>, values array<float>")
                     .groupBy("learner").applyInPandas(learn, "weights binary").collect())  # LEARNERS rows
    models = [np.frombuffer(bytes(r.weights), np.float32) for r in learned]
    return np.mean(models, axis=0) if models else np.zeros(WEIGHTS, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``quality_score``, the likelihood of good quality."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sums = np.array([weights[at] @ value for at, value in map(features, texts)], np.float64)
            yield pd.Series(1 / (1 + np.exp(-sums)))
        forget_words()

    return docs.withColumn("quality_score", scores("text"))


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored below the accepted score."""
    return score(docs, train(docs, labels)).where(F.col("quality_score") >= ACCEPTED_SCORE).select(*docs.columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, read_corpus(spark, base_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
