"""Small hand-built tables whose expected results are worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starforge import schemas
from starforge.operators.current import current_lines, dedup_by_key
from starforge.plans import pricing
from starforge.sinks.writers import sink_landing

T0 = dt.datetime(1998, 9, 3, 1, 0, 0)


def _write(spark, root, name, schema, rows):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="module")
def two_nations(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("two_nations"))
    _write(spark, root, "nation", schemas.NATION, [(0, "A", 0), (1, "B", 0)])
    _write(spark, root, "region", schemas.REGION, [(0, "R")])
    _write(spark, root, "src_supplier", schemas.SRC_SUPPLIER,
           [(7, "S", "addr", 0, "10-1", D("1.00"), "c")])
    _write(spark, root, "src_customer", schemas.SRC_CUSTOMER,
           [(1, "C1", None, 0, None, None, "X", None), (2, "C2", None, 1, None, None, "X", None)])
    _write(spark, root, "src_orders", schemas.SRC_ORDERS,
           [(100, 1, "F", None, None, None, None, 0, None),
            (200, 2, "F", None, None, None, None, 0, None),
            (300, 2, "F", None, None, None, None, 0, None),
            (400, 99, "F", None, None, None, None, 0, None)])
    _write(spark, root, "src_partsupp", schemas.SRC_PARTSUPP,
           [(5, 7, 1, D("1.00"), None), (5, 7, 1, D("1.00"), None)])

    def line(order, ship, qty, price, disc, tax):
        return (order, 5, 7, 1, D(qty), D(price), D(disc), D(tax), "N", "O", ship, None, None,
                None, None, None, 0, T0)

    _write(spark, root, "src_lineitem", schemas.SRC_LINEITEM, [
        line(100, dt.date(1998, 9, 1), "10", "100.00", "0.10", "0.05"),
        line(200, dt.date(1998, 9, 2), "20", "200.00", "0.00", "0.00"),
        line(300, dt.date(1998, 9, 3), "30", "300.00", "0.05", "0.08"),
        line(400, dt.date(1998, 1, 1), "40", "400.00", "0.00", "0.00"),
    ])
    return root


def _rows(df):
    return {(r.n_name, r.s_name): (r.sum_qty, r.sum_base_price, r.sum_disc_price, r.sum_charge,
                                   r.avg_qty, r.avg_price, round(r.avg_disc, 10), r.count_order)
            for r in df.collect()}


def test_supplier_nation_report(spark, two_nations):
    got = _rows(pricing.supplier_pricing_report(spark, two_nations))
    assert got == {("A", "S"): (D("60.00"), D("600.00"), D("575.0000"), D("602.300000"),
                                20.0, 200.0, 0.05, 3)}


@pytest.mark.parametrize("job", [pricing.customer_nation_pricing,
                                 pricing.customer_nation_pricing_star])
def test_customer_nation_reports(spark, two_nations, job):
    got = _rows(job(spark, two_nations))
    assert got == {
        ("A", "S"): (D("10.00"), D("100.00"), D("90.0000"), D("94.500000"), 10.0, 100.0, 0.1, 1),
        ("B", "S"): (D("20.00"), D("200.00"), D("200.0000"), D("200.000000"), 20.0, 200.0,
                     0.0, 1),
    }


def test_null_discount_counts_as_a_line_but_not_in_discount_sums(spark, two_nations, tmp_path):
    import shutil
    root = str(tmp_path / "nulls")
    shutil.copytree(two_nations, root)
    lines = spark.read.parquet(f"{two_nations}/src_lineitem.parquet")
    lines.where("l_orderkey = 100").withColumn("l_discount", F.lit(None).cast("decimal(5,2)")) \
        .unionByName(lines.where("l_orderkey <> 100")) \
        .write.mode("overwrite").parquet(f"{root}/src_lineitem.parquet")
    got = _rows(pricing.supplier_pricing_report(spark, root))[("A", "S")]
    assert got[7] == 3 and got[0] == D("60.00")
    assert got[2] == D("485.0000")  # 200 + 285: the null-discount line adds nothing
    assert got[6] == 0.025           # (0.00 + 0.05) / 2


def test_dedup_by_key_keeps_the_first_in_order(spark):
    df = spark.createDataFrame(
        [(1, 5, "old"), (1, 9, "new"), (1, None, "null"), (2, 1, "only"), (3, 4, "a"), (3, 4, "a")],
        "k int, v int, tag string")
    got = {r.k: r.tag for r in dedup_by_key(df, ["k"], [F.col("v").desc_nulls_last()]).collect()}
    assert got == {1: "new", 2: "only", 3: "a"}
    assert dedup_by_key(df, ["k"]).count() == 3


def test_current_line_prefers_latest_then_larger_values(spark):
    def row(loaded, batch, qty, comment):
        return (1, 5, 7, 1, D(qty), D("10.00"), D("0.01"), D("0.01"), "N", "O", None, None, None,
                None, None, comment, batch, loaded)

    rows = [row(T0, 1, "5", "first"), row(T0, 1, "5", "first"),
            row(T0 + dt.timedelta(days=1), 2, "3", None),
            row(T0 + dt.timedelta(days=1), 2, "3", "kept")]
    df = spark.createDataFrame(rows, schemas.SRC_LINEITEM)
    got = current_lines(df).collect()
    assert len(got) == 1 and got[0].l_comment == "kept" and got[0].l_quantity == D("3.00")


def test_sink_landing_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(i, None if i % 3 else f"n{i}") for i in range(25)],
                               "k long, name string")
    sink_landing({"t": df}, str(tmp_path), "json", max_records_per_file=10)
    back = spark.read.schema(df.schema).json(str(tmp_path / "t"))
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.select(F.col("_metadata.file_path")).distinct().count() >= 3


def test_star_join_drops_null_and_unknown_keys(spark):
    from starforge.operators.star import star_join
    fact = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 99)], "id int, s int")
    dim = spark.createDataFrame([(10, "a"), (11, "b")], "sk int, name string")
    joined = star_join(fact, {"supplier": dim}, {"supplier": ("s", "sk")})
    assert sorted((r.id, r.name) for r in joined.collect()) == [(1, "a"), (2, "b")]


def test_suppliers_sharing_name_and_nation_form_one_row(spark, two_nations, tmp_path):
    import shutil
    root = str(tmp_path / "twins")
    shutil.copytree(two_nations, root)
    _write(spark, root, "src_supplier", schemas.SRC_SUPPLIER,
           [(7, "S", "addr", 0, "10-1", D("1.00"), "c"), (8, "S", "other", 0, None, None, None)])
    lines = spark.read.parquet(f"{two_nations}/src_lineitem.parquet")
    lines.unionByName(lines.where("l_orderkey = 100").withColumn("l_suppkey", F.lit(8).cast("bigint"))
                      .withColumn("l_linenumber", F.lit(2))) \
        .write.mode("overwrite").parquet(f"{root}/src_lineitem.parquet")
    got = _rows(pricing.supplier_pricing_report(spark, root))
    assert list(got) == [("A", "S")]
    assert got[("A", "S")][7] == 4 and got[("A", "S")][0] == D("70.00")


def test_report_counts_every_star_line_once(spark, sf001):
    from starforge.operators.star import star_lines
    from starforge.sources.tables import Tables
    report = pricing.supplier_pricing_report(spark, sf001)
    total = report.agg(F.sum("count_order")).first()[0]
    assert total == star_lines(Tables(spark, sf001), []).count()


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = pricing.customer_nation_pricing(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = pricing.customer_nation_pricing(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, few)) == sorted(map(tuple, many))
