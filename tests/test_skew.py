"""Joins with frequent keys against plain dictionaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.operators.skew import frequent_keys, join_spread


@pytest.fixture
def rows(spark):
    keys = [7] * 600 + [None] * 300 + [k for k in range(100, 200)]
    return spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k int")


def test_only_keys_above_the_share_are_frequent(rows):
    found = {r.key: r.groups for r in frequent_keys(rows, "k", parts=20).collect()}
    assert found == {7: 12, None: 6}


def test_empty_rows_have_no_frequent_keys(spark, rows):
    assert frequent_keys(rows.limit(0), "k").count() == 0


@pytest.mark.parametrize("parts", [1, 20])
def test_every_row_meets_its_table_row_once(spark, rows, parts):
    names = {7: "seven", None: "none", 150: "other", 999: "unused"}
    table = spark.createDataFrame(list(names.items()), "k int, name string")
    got = join_spread(rows, table, "k", frequent_keys(rows, "k", parts), ["id"])
    assert got.columns == ["id", "k", "name"]
    want = sorted((r.id, names[r.k]) for r in rows.collect() if r.k in names)
    assert sorted((r.id, r.name) for r in got.collect()) == want


def test_no_task_gets_a_whole_frequent_key(spark, rows):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        many = rows.withColumn("id", F.explode(F.sequence(F.col("id") * 20, F.col("id") * 20 + 19)))
        table = rows.select("k").distinct().withColumn("name", F.lit("x"))
        got = join_spread(many, table, "k", frequent_keys(many, "k"), ["id"])
        loads = [r[1] for r in got.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(loads) == 20_000 and len(loads) == 8 and max(loads) < 3_500
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
