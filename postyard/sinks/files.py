"""File-table writers: idempotent append, versioned replacement, review CSV and the
sorted, Bloom-indexed layout used for point lookups."""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Folders in ``path`` whose names start with ``prefix``, sorted by name."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    return [f"{path.rstrip('/')}/{name}" for name in names if name.startswith(prefix)]


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p).close()


def publish(spark: SparkSession, draft: str, target: str) -> bool:
    """Give the folder ``draft`` the name ``target``; False when that name is taken."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source, goal = hadoop.Path(draft), hadoop.Path(target)
    context = hadoop.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(source, goal, spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
    except Py4JJavaError as error:
        if path_exists(spark, target) and path_exists(spark, draft):
            return False
        raise error
    return True


def has_table(spark: SparkSession, path: str) -> bool:
    """A committed Parquet table lives at ``path`` (Spark wrote its success marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def append_new_rows(df: DataFrame, path: str, key: str) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at ``path``, so
    a rerun over the same input adds nothing. The first append creates the table.

    Only stored keys at or above the smallest key of ``df`` can match, so the stored
    side of the anti-join is filtered to them; the filter reaches the Parquet scan,
    which skips the row groups of earlier loads (their largest key is below it) when
    keys grow from load to load. ``df`` should be materialised: its smallest key is
    read first."""
    spark = df.sparkSession
    if has_table(spark, path):
        lowest = df.agg(F.min(key)).first()[0]
        if lowest is None and df.where(F.col(key).isNull()).isEmpty():
            return
        existing = spark.read.parquet(path).select(key)
        if lowest is not None:
            existing = existing.where(F.col(key) >= F.lit(lowest))
        df = df.join(existing, key, "left_anti")
    df.write.mode("append").parquet(path)


def new_version_path(table_dir: str) -> str:
    """Folder for a new version: names sort by creation time."""
    return f"{table_dir.rstrip('/')}/v{int(time.time() * 1000):015d}_{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Newest committed version folder of a versioned table, None when there is none."""
    for candidate in reversed(folders(spark, table_dir, "v")):
        if has_table(spark, candidate):
            return candidate
    return None


def replace_table(df: DataFrame, table_dir: str, sort_by: list[str] | None = None,
                  range_partition: bool = False, partitions: int | None = None,
                  bloom_columns: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table and return its folder. Readers of the
    previous version are unaffected, and the first load needs no existing table.

    ``range_partition`` orders rows across files too (each file holds a key range);
    otherwise rows are sorted within each file only."""
    target = new_version_path(table_dir)
    out = df
    if sort_by:
        if range_partition:
            n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            out = out.repartitionByRange(n, *sort_by)
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists")
    for column in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(target)
    return target


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    version = current_version(spark, table_dir)
    return None if version is None else spark.read.parquet(version)


# Column of review files that names the text fields of a row that are NULL. Handles are free
# text, so no marker inside a field could be told apart from a handle that looks like it.
NULL_FIELDS = "null_fields"

REVIEW_CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                      "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def _texts(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, StringType)]


def write_review_csv(df: DataFrame, table_dir: str) -> str:
    """Write the review file (a CSV folder with a header) as a new version that replaces
    the one before, and return its folder. Every value is quoted, so spaces, newlines and
    commas in raw handles survive a read back; ``null_fields`` tells NULL from empty."""
    target = new_version_path(table_dir)
    texts = _texts(df.schema)
    missing = F.concat_ws(" ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in texts])
    rows = df.withColumn(NULL_FIELDS, missing).withColumns({c: F.coalesce(c, F.lit("")) for c in texts})
    rows.write.mode("errorifexists").options(**REVIEW_CSV_OPTIONS, quoteAll="true").csv(target)
    return target


def read_review_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a review file as they were written; ``schema`` is theirs."""
    rows = spark.read.schema(f"{schema}, {NULL_FIELDS} string").options(**REVIEW_CSV_OPTIONS, multiLine="true").csv(path)
    missing = F.split(F.coalesce(NULL_FIELDS, F.lit("")), " ")
    return rows.withColumns({c: F.when(~F.array_contains(missing, c), F.coalesce(c, F.lit("")))
                             for c in _texts(rows.schema) if c != NULL_FIELDS}).drop(NULL_FIELDS)


def write_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_and_read(df: DataFrame, table_dir: str, **layout) -> DataFrame:
    """Write ``df`` as a new version of the table at ``table_dir`` and return the rows
    as written (reading them back also cuts the lineage for later steps)."""
    return df.sparkSession.read.parquet(replace_table(df, table_dir, **layout))
