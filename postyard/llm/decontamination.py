"""Benchmark decontamination: find passages of test items in training documents.

Words are runs of ASCII letters and digits and of non-ASCII characters, with A to Z
lower-cased. Every run of ten words of a test item is a window (a shorter item is one
window). The hashes of all windows form a small table that is sent to every task; each
document's own windows are hashed, looked up there, and verified word by word.

A row is recognised by its id and a hash of its text, so repeated rows and null ids get
the result of their own text. Null and empty texts have no words and are never hit.
Test items with a null id count as one item, written as an empty name in the digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.llm.corpus import ascii_lower, read_corpus
from postyard.session import cut_lineage

WINDOW_WORDS = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows of test items that are sent to every task, about 100 bytes each. A larger test
# set is joined with a shuffle instead.
MAX_BROADCAST_WINDOWS = 2_000_000
# Documents with a candidate window whose hashes (8 bytes each) are sent to every task, so
# that only their texts are shuffled for verification.
MAX_BROADCAST_DOCUMENTS = 5_000_000


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _hashes(words: Column, length: int) -> Column:
    """Hash of every run of ``length`` words, by position."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - length),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))
    return F.when(F.size(words) >= length, runs).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """The distinct windows of the test items (number, window), and which items hold each
    (number, item). Passages that many items share are one window, so that only this first
    table, and never a list of items, is sent to the tasks that read documents."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = items.select("item", "words", length.alias("length"),
                          F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at"))
    held = cut_lineage(starts.select("item", F.slice("words", F.col("at"), F.col("length")).alias("window")).distinct())
    windows = cut_lineage(held.select("window").distinct().withColumn("number", F.monotonically_increasing_id()))
    return windows, held.join(windows, "window").select("number", "item")


def contaminated_rows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """One row per document (doc_id, text_key) that holds one of the test ``windows``, with the
    number of its words inside such windows and their sorted ``numbers``."""
    sizes = windows.groupBy(F.size("window").alias("length")).count().collect()  # a row per length, ten at most
    lengths = sorted(r.length for r in sizes) or [WINDOW_WORDS]
    keyed = None
    for n in lengths:
        key = F.xxhash64(*[F.get("window", F.lit(k)) for k in range(n)])
        part = windows.where(F.size("window") == n).select(key.alias("key"), "window", "number")
        keyed = part if keyed is None else keyed.unionByName(part)
    if sum(r["count"] for r in sizes) <= MAX_BROADCAST_WINDOWS:
        keyed = F.broadcast(keyed)

    # Only the hashes are spread over rows, not the words: candidates are verified below.
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    hashed = texts.select("doc_id", "text_key", F.size("words").alias("n"),
                          F.concat(*[_hashes(F.col("words"), n) for n in lengths]).alias("hashes"))
    # The hashes of all lengths lie end to end: the place in that list gives the length
    # and the word position.
    at, length, first, passed = F.col("place"), F.lit(lengths[0]), F.lit(0), F.lit(0)
    for before, n in zip(lengths, lengths[1:]):
        passed = passed + F.greatest(F.col("n") - before + 1, F.lit(0))
        length = F.when(at >= passed, n).otherwise(length)
        first = F.when(at >= passed, passed).otherwise(first)
    # The outer form keeps Spark from adding a filter on the array, which would be pushed
    # down with the word splitting inside the loop over windows.
    candidates = cut_lineage(
        hashed.select("doc_id", "text_key", "n", F.posexplode_outer("hashes").alias("place", "key"))
              .join(keyed, "key").where(F.size("window") == length)
              .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
              .agg(F.collect_list(F.struct((at - first).alias("start"), "window", "number")).alias("hits")))

    keys = candidates.select("hit_key").distinct()
    if candidates.count() <= MAX_BROADCAST_DOCUMENTS:
        keys = F.broadcast(keys)
    suspects = texts.join(keys, texts["text_key"] == keys["hit_key"], "left_semi")
    same_row = suspects["doc_id"].eqNullSafe(candidates["hit_id"]) & (suspects["text_key"] == candidates["hit_key"])
    verified = suspects.join(candidates, same_row).select("doc_id", "text_key", F.filter("hits", lambda h: F.slice(
        "words", h["start"] + 1, F.size(h["window"])) == h["window"]).alias("hits"))
    spans = F.array_sort(F.array_distinct(F.transform("hits", lambda h: F.struct(
        h["start"].cast("bigint").alias("start"), (h["start"] + F.size(h["window"])).cast("bigint").alias("end")))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("bigint").alias("reached"), F.lit(0).cast("bigint").alias("words")),
        lambda a, s: F.struct(
            F.greatest(a["reached"], s["end"]).alias("reached"),
            (a["words"] + F.greatest(s["end"] - F.greatest(a["reached"], s["start"]), F.lit(0))).alias("words")),
        lambda a: a["words"])
    numbers = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["number"])))
    # Equal rows have equal results, so one of them is enough.
    return (verified.select("doc_id", "text_key", covered.alias("n_hit"), numbers.alias("numbers"))
                    .dropDuplicates(["doc_id", "text_key"]).where(F.col("n_hit") > 0))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a passage of a test item."""
    hit = contaminated_rows(docs, benchmark_windows(benchmark, window)[0]).select(F.col("doc_id").alias("hit_id"), "text_key")
    same = docs["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(docs["text"]) == hit["text_key"])
    return docs.join(hit, same, "left_anti")


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every document with its word count, the words inside test passages, and the items
    these come from (count and sha-256 of their sorted, comma-joined ids)."""
    windows, holders = benchmark_windows(benchmark, window)
    hit = cut_lineage(contaminated_rows(docs, windows))
    # Documents with the same windows have the same items, which are gathered once for all.
    sets = hit.select("numbers").distinct()
    named = (sets.select("numbers", F.explode("numbers").alias("number")).join(holders, "number")
                 .groupBy("numbers").agg(F.array_sort(F.collect_set("item")).alias("items"))
                 .select("numbers", F.size("items").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("digest")))
    hit = hit.join(named, "numbers").select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "n_hit",
                                            "n_items", "digest")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                       F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    joined = rows.join(hit, rows["doc_id"].eqNullSafe(hit["hit_id"]) & (rows["text_key"] == hit["hit_key"]), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return joined.select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
                         F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("items_sha256"),
                         (n_hit > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contamination report of all documents against all benchmark items."""
    return contamination_report(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
