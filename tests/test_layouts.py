"""Stored layouts: joins without a shuffle and files that filters rule out."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows
from starforge.plans import warehouse
from starforge.plans.star_tables import FACT_LINEITEM_SQL
from starforge.sinks.layouts import along_curve, file_spans, store_along_curve


def test_fact_from_buckets_moves_no_rows(spark, odd, duck_odd):
    fact = warehouse.fact_from_buckets(spark, odd)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = warehouse.fact_from_buckets(spark, odd)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    assert_same_rows(fact, duck_odd.execute(FACT_LINEITEM_SQL).fetchall())


def test_a_filter_on_either_column_needs_few_files(spark, sf001):
    files = warehouse.publish_fact_by_date_and_supplier(spark, sf001, files=64).collect()
    dates = sorted(r.least_ship_date for r in files if r.least_ship_date)
    day, supplier = dates[len(dates) // 2], 50
    by_date = [r for r in files if r.least_ship_date and r.least_ship_date <= day <= r.greatest_ship_date]
    by_supplier = [r for r in files if r.least_supplier_key and r.least_supplier_key <= supplier <= r.greatest_supplier_key]
    assert len(files) > 40 and len(by_date) < len(files) / 3 and len(by_supplier) < len(files) / 3


def test_curve_keeps_every_row_and_takes_nulls_and_frequent_values(spark, tmp_path):
    rows = spark.range(2000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("a"), F.when(F.col("id") < 1500, 7).otherwise(F.col("id")).alias("b"))
    placed = along_curve(rows, ["a", "b"])
    assert placed.columns == ["id", "a", "b", "curve"] and placed.filter("curve IS NULL").count() == 0
    store_along_curve(rows, str(tmp_path / "t"), ["a", "b"], 10)
    back = spark.read.parquet(str(tmp_path / "t"))
    assert back.exceptAll(rows).count() == 0 and back.count() == 2000
    assert file_spans(back, ["b"]).agg(F.max("rows")).first()[0] < 500
    store_along_curve(rows.limit(0), str(tmp_path / "none"), ["a", "b"], 10)
    assert spark.read.schema(rows.schema).parquet(str(tmp_path / "none")).count() == 0
