"""Secret scans: credentials found by pattern, and random strings found by likelihood.

Three patterns find what announces itself: assignments to secret names, cloud access
keys, and long hexadecimal strings. For the rest, character Markov models of random
strings and of ordinary words are compared, once for base-64 letters and once for
upper-case hexadecimal ones. A long token that is far likelier random in either alphabet
is reported as ``random``, unless patterns found all of it. What patterns leave of a token is
also judged by itself.

The models are trained on labelled samples drawn from the corpus itself: words of a
bounded number of documents are the ordinary strings (next to plain numbers, which are
easily taken for hexadecimal), and digests of the same words are the random ones. All work is done with column
expressions.

Null and empty texts have no spans; with no words to learn from, no token is random.
Positions are code points, ends are exclusive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.llm.corpus import read_corpus

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"

ALPHABETS = ("base64", "hex")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Documents, in expectation, whose words train the models.
TRAINING_DOCUMENTS = 200
# A token is random when it is e^15 times likelier so, and by this much per character.
MIN_LOG_RATIO = 15.0
MIN_MEAN_LOG_RATIO = 0.6
REDACTED = "[secret]"

SPANS = "array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as (start, rank of kind, end). A
    match lies where its own text first occurs after the previous match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(done: Column, match: Column) -> Column:
        start = F.position(match, text, done["end"] + 1) - 1
        end = start + F.char_length(match)
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end")))
        kept = span if keep is None else F.when(keep(match), span).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("end"), F.concat(done["spans"], kept).alias("spans"))

    none = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(found, none, step, lambda done: done["spans"])


def pattern_spans(text: Column) -> Column:
    """Spans of the three patterns, ordered by start and kind."""
    long_enough = lambda match: F.char_length(F.regexp_extract(match, ASSIGN, 2)) >= 6
    return F.array_sort(F.concat(_spans(text, ASSIGN, "assign", long_enough), _spans(text, ACCESS, "access"),
                                 _spans(text, HEX, "hex")))


def labelled_samples(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(sample, letters, is_random): words of about ``documents`` documents, picked by a hash
    of their text, and digests of these words, for each of the ALPHABETS."""
    share = min(1.0, documents / max(docs.count(), 1))
    picked = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < max(1, int(share * 1_000_000)))
    word = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z]{4,}"), F.lit(0))))
    digest, number = F.sha2("word", 256), F.abs(F.xxhash64("word")).cast("string")
    sample = lambda text, letters, is_random: F.struct(
        text.alias("sample"), F.lit(letters).alias("letters"), F.lit(is_random).alias("is_random"))
    return picked.select(word.alias("word")).distinct().select(F.inline(F.array(
        sample(F.col("word"), "base64", False), sample(F.rtrim(F.base64(F.unhex(digest)), F.lit("=")), "base64", True),
        sample(F.col("word"), "hex", False), sample(number, "hex", False), sample(F.upper(digest), "hex", True))))


def log_ratios(samples: DataFrame) -> list[list[float]]:
    """For each of ALPHABETS and each pair of letters (row by row), the log of how much
    likelier the second follows the first in random samples than in ordinary ones."""
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("sample") - 1),
                                 lambda i: F.substring(F.col("sample"), i, F.lit(2))))
    counts = (samples.where(F.char_length("sample") > 1).select("letters", "is_random", pair.alias("pair"))
                     .groupBy("letters", "is_random", "pair").count().collect())  # at most 4 x letters^2 rows
    size = len(LETTERS)
    seen = {(a, kind): [[1.0] * size for _ in LETTERS] for a in ALPHABETS for kind in (False, True)}
    for row in counts:
        first, second = LETTERS.find(row.pair[0]), LETTERS.find(row.pair[1])
        if first >= 0 and second >= 0:
            seen[row.letters, row.is_random][first][second] += row["count"]
    chance = {key: [n / sum(row) for row in rows for n in row] for key, rows in seen.items()}
    return [[math.log(r / o) for r, o in zip(chance[a, True], chance[a, False])] for a in ALPHABETS]


def log_likelihood_ratio(token: Column, ratios: list[float]) -> Column:
    """Sum of the log ratios over the letter pairs of ``token``."""
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    letters = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(LETTERS), c) - 1)
    return F.aggregate(
        letters, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
        lambda a, c: F.struct(c.alias("last"), (a["sum"] + F.when(a["last"] < 0, 0.0).otherwise(
            F.get(table, a["last"] * len(LETTERS) + c))).alias("sum")),
        lambda a: a["sum"])


def _covered(span: Column, found: Column) -> Column:
    """Whether the spans ``found``, ordered by start, together hold all of ``span``."""
    return F.aggregate(found, span["start"], lambda end, f: F.when(
        f["start"] <= end, F.greatest(end, f["end"])).otherwise(end)) >= span["end"]


def _blanked(text: Column, found: Column) -> Column:
    """``text`` with spaces in place of the spans ``found``, ordered by start."""
    def step(done: Column, span: Column) -> Column:
        start = F.greatest(done["end"], span["start"])
        end = F.greatest(done["end"], span["end"])
        return F.struct(end.alias("end"), F.concat(
            done["text"], F.substring(text, done["end"] + 1, start - done["end"]),
            F.repeat(F.lit(" "), F.greatest(end - start, F.lit(0)))).alias("text"))

    return F.aggregate(found, F.struct(F.lit(0).alias("end"), F.lit("").alias("text")), step,
                       lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.char_length(text))))


def random_spans(text: Column, found: Column, ratios: list[list[float]]) -> Column:
    """Tokens that look random and that the spans ``found`` do not hold whole, and random
    looking rests of other tokens outside these spans."""
    def is_random(token: Column) -> Column:
        score = F.greatest(*[log_likelihood_ratio(token, table) for table in ratios])
        return (score >= MIN_LOG_RATIO) & (score >= MIN_MEAN_LOG_RATIO * F.char_length(token))

    spans_of = lambda t: _spans(t, TOKEN, "random", is_random)
    tokens = F.filter(spans_of(text), lambda s: ~_covered(s, found))
    blanked = F.when(F.size(found) > 0, F.array(_blanked(text, found))).otherwise(F.array().cast("array<string>"))
    rests = F.flatten(F.transform(blanked, spans_of))
    # Each list is bound to a name once, so that it is not worked out anew for every span.
    return F.flatten(F.transform(F.array(F.struct(tokens.alias("tokens"), rests.alias("rests"))), lambda both: F.concat(
        both["tokens"], F.filter(both["rests"], lambda r: ~F.exists(
            both["tokens"], lambda t: (t["start"] <= r["start"]) & (r["end"] <= t["end"]))))))


def find_secrets(docs: DataFrame, ratios: list[list[float]] | None = None) -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``secret_spans`` (all kinds), each an array of
    (start, rank, end), where rank is the place in KINDS."""
    ratios = log_ratios(labelled_samples(docs)) if ratios is None else ratios
    text = F.coalesce("text", F.lit(""))
    by_pattern = docs.withColumn("pattern_spans", pattern_spans(text))
    return by_pattern.withColumn("secret_spans", F.array_sort(F.concat(
        "pattern_spans", random_spans(text, F.col("pattern_spans"), ratios))))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by a marker and ``n_chars`` counted anew.
    Overlapping secrets become one marker; other texts stay as they are."""
    text = F.col("text")

    def step(done: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= done["end"], F.concat(
            F.substring(text, done["end"] + 1, span["start"] - done["end"]), F.lit(REDACTED))).otherwise("")
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), F.concat(done["text"], gap).alias("text"))

    redacted = F.aggregate("secret_spans", F.struct(F.lit(0).alias("end"), F.lit("").alias("text")), step,
                           lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.char_length(text))))
    changed = F.size("secret_spans") > 0
    out = find_secrets(docs).withColumn("text", F.when(changed, redacted).otherwise(text))
    return out.withColumn("n_chars", F.when(changed, F.char_length("text").cast("bigint"))
                          .otherwise(F.col("n_chars"))).select(*docs.columns)


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document: spans by pattern, a digest of these, and all spans as text."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["rank"] == KINDS.index(kind))).cast("bigint")
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("secret_spans").alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of all documents."""
    return secrets_report(read_corpus(spark, base_dir, "documents"))
