"""Relational database extracts and loads through Spark's JDBC source and sink.

A batched extract splits a numeric key range into partitions of about
``batch_rows`` keys; Spark issues one bounded ``WHERE`` query per
partition, each on its own connection, so no task holds more than its
range and the database sees bounded result sets. A pre-joined extract is
passed as an aliased subquery, so the join runs inside the database and
the same key-range split applies to its result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc_query(spark: SparkSession, url: str, sql: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """The result of ``sql`` run by the database, joins included, as one partition."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def key_bounds(spark: SparkSession, url: str, relation: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """Least and greatest ``column`` of ``relation``, computed by the database."""
    row = scan_jdbc_query(
        spark, url, f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {relation}',
        properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def batch_count(lo: int, hi: int, batch_rows: int) -> int:
    """Partitions that cut keys ``lo..hi`` into ranges of about ``batch_rows`` keys."""
    return max(1, math.ceil((hi - lo + 1) / batch_rows))


def scan_jdbc_batched(spark: SparkSession, url: str, relation: str, column: str,
                      batch_rows: int = 10_000, properties: dict[str, str] | None = None,
                      fetch_size: int = 10_000,
                      bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read ``relation`` (a table or an aliased ``(SELECT ...) q``) in key-range batches.

    The range of ``column`` is cut into about ``(hi - lo + 1) / batch_rows``
    partitions. Each opens a connection when its task runs, so the cluster's
    task slots bound how many are open at once. Sparse keys only make some ranges smaller. Rows with a null
    key fall in the first partition, as Spark's JDBC split puts them there.
    """
    bounds = bounds or key_bounds(spark, url, relation, column, properties)
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", relation)
              .option("fetchsize", fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if bounds is None:
        return reader.load()
    lo, hi = bounds
    parts = batch_count(lo, hi, batch_rows)
    return (reader.option("partitionColumn", column).option("lowerBound", lo)
            .option("upperBound", hi + 1).option("numPartitions", parts).load())


def sink_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
              mode: str = "append", properties: dict[str, str] | None = None) -> None:
    """Bulk-load ``df`` into ``table`` with batched inserts, one connection per partition."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
