"""Joins that stay even when a few keys hold a large share of all rows.

A key that more than ``1 / parts`` of the rows carry is frequent; there are
fewer than ``parts`` of them at any size. The rows of a frequent key are dealt
over as many groups as it has times that share, and the one table row they look
for is repeated for each group. Every other key is joined as it is, so the rows
are moved once and none meets more than it must.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def frequent_keys(rows: DataFrame, key: str, parts: int = 1000) -> DataFrame:
    """Keys on more than ``1 / parts`` of the rows, null included, and their number of groups.

    Returns ``key`` and ``groups``, fewer than ``parts`` rows. Pass a column-pruned
    scan: the counts need nothing but the key.
    """
    seen = Observation()
    counts = rows.observe(seen, F.count(F.lit(1)).alias("rows")).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("times"))
    top = counts.orderBy(F.col("times").desc()).limit(parts).collect()
    found = [(r.key, -(-r.times * parts // seen.get["rows"])) for r in top if r.times * parts > seen.get["rows"]]
    schema = StructType([StructField("key", rows.schema[key].dataType), StructField("groups", LongType())])
    return rows.sparkSession.createDataFrame(found, schema)


def join_spread(rows: DataFrame, table: DataFrame, key: str, frequent: DataFrame, spread: list[str]) -> DataFrame:
    """Inner-join ``rows`` with the one row that ``table`` has for each ``key``.

    Nulls are equal to each other here; filter them first where they should
    match nothing. ``frequent`` comes from :func:`frequent_keys`; it may be out
    of date or empty, which changes the load of the tasks, not the result.
    Rows of a frequent key are dealt by the hash of the columns ``spread``, so a
    repeated task deals them alike. Returns the columns of ``rows``, then those
    of ``table`` but for the key.
    """
    groups = F.broadcast(frequent.toDF("_frequent", "_groups"))

    def marked(part: DataFrame) -> DataFrame:
        return part.join(groups, part[key].eqNullSafe(F.col("_frequent")), "left").drop("_frequent")

    dealt = marked(rows).withColumn("_group", F.coalesce(F.pmod(F.xxhash64(*spread), F.col("_groups")), F.lit(0)))
    last = F.coalesce(F.col("_groups"), F.lit(1)) - 1
    held = marked(table).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("_groups")
    held = held.withColumnRenamed(key, "_key")
    joined = dealt.drop("_groups").join(held, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_group") == F.col("_other")))
    return joined.drop("_key", "_group", "_other")
