"""Fill-in-the-middle documents: a text is cut at two random places, and its middle is moved to
the end, so that a model learns to fill gaps.

Cuts are given in units (single characters unless a pattern for larger units is given), while
the parts are counted in characters. A text is held in blocks of a fixed size. A Fenwick tree
over the blocks stores how many units and how many characters each holds; a descent from its
root finds the block of a cut, and only that block is searched for the exact place.

Cuts and form depend on the document id alone, so every run gives the same result. A text that
is null, empty or holds a marker stays as it is. A null id draws the numbers of the text
``null``. Repeated rows give equal results, and other columns are kept unless they have the
name of a new one, which replaces them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.llm.corpus import read_corpus

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = "1"
BLOCK_BYTES = 4096


class CutIndex:
    """Finds where the n-th unit of a UTF-8 text ends.

    ``unit`` is a pattern for units longer than a character, matched from left to right;
    characters that it does not match belong to the unit before them."""

    def __init__(self, text: bytes, unit: str | None = None):
        self.text = text
        data = np.frombuffer(text, np.uint8)
        self.first_bytes = (data & 0xC0) != 0x80  # all but these continue a character
        if unit is None:
            self.unit_starts = self.first_bytes
        else:
            decoded = text.decode("utf-8")
            self.unit_starts = np.zeros(len(data), bool)
            begins = [m.start() for m in re.finditer(unit, decoded) if m.end() > m.start()]
            self.unit_starts[np.flatnonzero(self.first_bytes)[begins]] = True
        edges = np.arange(0, len(data), BLOCK_BYTES)
        counts = np.zeros((len(edges), 2), np.int64)
        if len(edges):
            counts[:, 0] = np.add.reduceat(self.unit_starts, edges, dtype=np.int64)
            counts[:, 1] = np.add.reduceat(self.first_bytes, edges, dtype=np.int64)
        self.units = int(counts[:, 0].sum())
        # Node i holds the sums of the blocks after i minus its lowest set bit, up to i.
        self.tree = [(0, 0), *map(tuple, counts.tolist())]
        for i in range(1, len(self.tree)):
            parent = i + (i & -i)
            if parent < len(self.tree):
                units, characters = self.tree[parent]
                self.tree[parent] = (units + self.tree[i][0], characters + self.tree[i][1])

    def cut(self, n: int) -> tuple[int, int]:
        """Bytes and characters before the cut behind the ``n``-th unit."""
        if n <= 0:
            return 0, 0
        # The cut lies where the next unit starts: find the last block before that one.
        block, units, characters = 0, 0, 0
        step = 1 << len(self.tree).bit_length()
        while step:
            ahead = block + step
            if ahead < len(self.tree) and units + self.tree[ahead][0] <= n:
                block, units, characters = ahead, units + self.tree[ahead][0], characters + self.tree[ahead][1]
            step >>= 1
        start = block * BLOCK_BYTES
        if start >= len(self.text):
            return len(self.text), characters
        place = int(np.flatnonzero(self.unit_starts[start:start + BLOCK_BYTES])[n - units])
        return start + place, characters + int(self.first_bytes[start:start + place].sum())


def _numbers(doc_id: Column, seed: str) -> list[Column]:
    """Four numbers of 32 bits, fixed by the id and the seed."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("null"))), 256)
    return [F.conv(F.substring(digits, 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: str = SEED, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT, unit: str | None = None) -> DataFrame:
    """``docs`` with ``form`` (plain, psm or spm: the order of prefix, suffix and middle), the
    transformed ``output``, ``n_units``, and the characters of prefix and middle (null if plain)."""
    text = F.coalesce("text", F.lit(""))
    a, b, plain, order = _numbers(F.col("doc_id"), seed)
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | text.contains(marker)
    form = F.when((text == "") | marked | (plain % 100 >= 100 - plain_percent), "plain").when(
        order % 100 < suffix_first_percent, "spm").otherwise("psm")

    @F.pandas_udf("output string, n_units long, prefix_chars long, middle_chars long")
    def transformed(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, forms, firsts, seconds in batches:
            rows = []
            for whole, shape, first, second in zip(texts, forms, firsts, seconds):
                index = CutIndex(whole, unit)
                if shape == "plain":
                    rows.append((whole.decode("utf-8"), index.units, None, None))
                    continue
                ends = sorted((first % (index.units + 1), second % (index.units + 1)))
                (p, p_chars), (m, m_chars) = map(index.cut, ends)
                prefix, middle, suffix = (part.decode("utf-8") for part in (whole[:p], whole[p:m], whole[m:]))
                parts = (PREFIX, prefix, SUFFIX, suffix) if shape == "psm" else (SUFFIX, suffix, PREFIX, prefix)
                rows.append(("".join((*parts, MIDDLE, middle)), index.units, p_chars, m_chars - p_chars))
            made = pd.DataFrame(rows, columns=["output", "n_units", "prefix_chars", "middle_chars"])
            yield made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    made = docs.withColumn("form", form).withColumn("_made", transformed(text.cast("binary"), "form", a, b))
    names = ("output", "n_units", "prefix_chars", "middle_chars")
    return made.withColumns({name: F.col(f"_made.{name}") for name in names}).drop("_made")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given. Transformed texts hold each marker once."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def rearranged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document after the transformation and after undoing it."""
    made = fill_in_middle(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output"), 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
