"""File layouts that spare later jobs a shuffle or most of a scan.

Tables that are joined on one key again and again are stored in buckets of
that key: Spark then joins and deduplicates them bucket by bucket, where they lie.
Tables that are filtered on several columns are stored along a space-filling
curve through them, so that each file spans a small part of every column and
the statistics in its footer rule it out for most filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def store_in_buckets(rows: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``rows`` at ``path`` as the catalogue's ``table``, one sorted file a bucket, and read it back.

    Tables with as many buckets of the same type of key are joined on it without moving a row.
    """
    dealt = rows.repartition(buckets, key)
    dealt.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return rows.sparkSession.table(table)


def along_curve(rows: DataFrame, columns: Sequence[str], bits: int = 8) -> DataFrame:
    """Add ``curve``, the place of each row on a curve through ``columns``, numbers or dates.

    Each column is cut into ``2 ** bits`` parts of about equal size, so a
    skewed one is spread like any other; the places' bits take turns. A value that
    is very frequent forms a part of its own. Nulls come last.
    """
    places = rows
    numbers = {}
    for i, column in enumerate(columns):
        value = F.unix_date(column) if isinstance(rows.schema[column].dataType, T.DateType) else F.col(column)
        places, numbers[f"_at{i}"] = places.withColumn(f"_at{i}", value.cast("double")), f"_part{i}"
    steps = [i / 2**bits for i in range(1, 2**bits)]
    for (at, part), cuts in zip(numbers.items(), places.approxQuantile(list(numbers), steps, 0.25 / 2**bits), strict=True):
        splits = [-inf, *(sorted(set(cuts)) or [0.0]), inf]
        places = Bucketizer(splits=splits, inputCol=at, outputCol=part, handleInvalid="keep").transform(places.fillna(float("nan"), [at]))
    turns = [
        F.shiftleft(F.shiftright(F.col(part).cast("long"), bit).bitwiseAND(F.lit(1)), bit * len(columns) + i)
        for i, part in enumerate(numbers.values()) for bit in range(bits + 1)
    ]
    return places.withColumn("curve", sum(turns[1:], turns[0])).drop(*numbers, *numbers.values())


def store_along_curve(rows: DataFrame, path: str, columns: Sequence[str], files: int) -> None:
    """Write ``rows`` as about ``files`` Parquet files, each spanning a small part of every column."""
    placed = along_curve(rows, columns)
    # Rows at one place are told apart by their hash, so a frequent combination fills several files.
    order = ["curve", F.xxhash64(*rows.columns)]
    placed.repartitionByRange(files, *order).sortWithinPartitions("curve").drop("curve").write.mode("overwrite").parquet(path)


def file_spans(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows, and the least and greatest value of each column, of every file that ``rows`` is read from."""
    spans = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("greatest", F.max))]
    return rows.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"), *spans)
