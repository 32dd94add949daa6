"""Relational databases through Spark's JDBC source: partitioned reads of a query
result and batched bulk inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int = 1) -> DataFrame:
    """A query result as a DataFrame. With a numeric ``partition_column`` and bounds the
    read is split into ``partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("dbtable", f"({query}) q")
                        .option("partitionColumn", partition_column)
                        .option("lowerBound", str(lower)).option("upperBound", str(upper))
                        .option("numPartitions", str(partitions)))
    else:
        reader = reader.option("query", query)
    return reader.load()


def insert_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000, mode: str = "append") -> None:
    """Bulk-insert ``df`` into ``table``, each task sending batches of ``batch_size``."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
               .option("batchsize", str(batch_size)).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
