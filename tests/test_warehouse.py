import math
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from plain_pricing import pricing_rows
from starforge.operators import star
from starforge.plans import pricing, warehouse
from starforge.sources.tables import Tables

CASES = [
    (warehouse.build_star_warehouse, warehouse.BUILD_STAR_WAREHOUSE_SQL),
    (warehouse.ingest_source_extracts, warehouse.INGEST_SOURCE_EXTRACTS_SQL),
    (warehouse.publish_fact_by_ship_year, warehouse.PUBLISH_FACT_BY_SHIP_YEAR_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_at_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001.execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd.execute(sql).fetchall())


def _same_table(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_twice_equals_build_once_and_audits(spark, odd, tmp_path):
    out = str(tmp_path / "wh")
    t = Tables(spark, odd)
    first = {r.table_name: r.row_count for r in warehouse.build_warehouse(t, out).collect()}
    snapshot = {n: spark.read.parquet(f"{out}/{n}").collect() for n in warehouse.STAR_TABLES}
    second = {r.table_name: r.row_count for r in warehouse.build_warehouse(t, out).collect()}
    assert first == second
    for n in warehouse.STAR_TABLES:
        assert sorted(map(tuple, snapshot[n])) == sorted(
            map(tuple, spark.read.parquet(f"{out}/{n}").collect()))
    audits = warehouse.audit_findings(spark, out)
    rec = {r.name: r for r in audits["reconcile"].collect()}
    assert all(r.difference == 0 for r in rec.values())
    # Lines of suppliers without a nation are in the fact but not in the supplier dimension.
    fk = audits["foreign_keys"].where(F.col("reference") == "fact_lineitem.supplier_key->dim_supplier")
    assert fk.count() >= 1


def test_ingest_rerun_replaces(spark, odd, tmp_path):
    out = str(tmp_path / "ing")
    t = Tables(spark, odd)
    a = sorted(warehouse.ingest(t, out).collect())
    b = sorted(warehouse.ingest(t, out).collect())
    assert a == b
    for r in a:
        assert r.rows_written + r.rows_rejected <= r.rows_read
    q = spark.read.parquet(f"{out}/_quarantine/src_lineitem")
    assert set(r.reject_reason for r in q.select("reject_reason").distinct().collect()) <= {
        "null key", "no order"}


def test_ingest_counts_each_line_once_where_an_order_came_twice(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    for name in ("src_supplier", "src_customer", "src_part", "src_partsupp", "src_lineitem"):
        t[name].write.parquet(f"{tmp_path}/in/{name}.parquet")
    t.src_orders.unionByName(t.src_orders).write.parquet(f"{tmp_path}/in/src_orders.parquet")
    found = {r.table_name: r for r in warehouse.ingest(Tables(spark, f"{tmp_path}/in"), f"{tmp_path}/out").collect()}
    assert found["src_lineitem"].rows_read == t.src_lineitem.count()
    # Rows are written where they end up, never in between.
    written = {p.parent.name for p in (tmp_path / "out").glob("**/_SUCCESS") if p.parent.parent.name != "_quarantine"}
    assert written == {*found, "_missing_orders"}


def test_year_filter_reads_only_its_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "by_year")
    t = Tables(spark, sf0001)
    fact = star.fact_lineitem(t.src_lineitem, t.src_orders)
    counts = {r.ship_year: r.rows for r in warehouse.publish_fact_partitioned(fact, out).collect()}
    assert sum(counts.values()) == fact.count()
    year = next(y for y in counts if y is not None)
    df = warehouse.read_fact_by_year(spark, out).where(F.col("ship_year") == year)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ship_year" in plan
    assert df.count() == counts[year]
    files = {r.f for r in df.select(F.col("_metadata.file_path").alias("f")).distinct().collect()}
    assert files and all(f"ship_year={year}" in f for f in files)


def test_land_star_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "landed")
    t = Tables(spark, odd)
    report = {r.table_name: r for r in warehouse.land_star(t, out, max_records=500).collect()}
    built = {
        "dim_supplier": star.dim_supplier(t.src_supplier, t.nation),
        "dim_customer": star.dim_customer(t.src_customer, t.nation),
        "fact_lineitem": star.fact_lineitem(t.src_lineitem, t.src_orders),
    }
    for name, df in built.items():
        back = warehouse.read_landed_star(spark, out, name)
        assert back.dtypes == df.dtypes
        _same_table(back, df)
        assert report[name].rows == df.count()
        assert report[name].files >= math.ceil(report[name].rows / 500)
        per_file = (back.groupBy(F.col("_metadata.file_path")).count()
                    .agg(F.max("count")).first()[0])
        assert per_file <= 500


def test_csv_report_quotes_awkward_names(spark, tmp_path):
    # Made-up supplier names holding a comma, a quote and a null.
    rows = [("N1", 'Acme, "Best"', 1), ("N2", None, 2), (None, "plain", 3)]
    df = spark.createDataFrame(rows, "n_name string, s_name string, count_order bigint")
    back = warehouse.publish_report(df, str(tmp_path / "csv"))
    assert sorted(back.collect(), key=lambda r: r.count_order) == sorted(
        df.collect(), key=lambda r: r.count_order)
    header = open(next((tmp_path / "csv").glob("part-*.csv"))).readline().strip()
    assert header == "n_name,s_name,count_order"


@pytest.mark.parametrize("job,sql", [
    (warehouse.fact_reference_audit, warehouse.FACT_REFERENCE_AUDIT_SQL),
], ids=["fact_reference_audit"])
def test_published_star_queries(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd.execute(sql).fetchall())


def test_reports_run_over_ingested_tables(spark, odd, duck_odd, tmp_path):
    import shutil
    out = str(tmp_path / "ingested")
    warehouse.ingest(Tables(spark, odd), out).collect()
    for name in ("nation", "region"):
        src = f"{odd}/{name}.parquet"
        if os.path.isdir(src):
            shutil.copytree(src, f"{out}/{name}.parquet")
        else:
            shutil.copy(src, out)
    # Ingest keeps current lines whose order exists, so the report over the conformed
    # tables equals the report over the raw extracts.
    assert_same_rows(pricing.supplier_pricing_report(spark, out),
                     pricing_rows(duck_odd))


@pytest.mark.parametrize("job", [warehouse.publish_report_csv, warehouse.warehouse_supplier_pricing])
def test_published_pricing(spark, odd, duck_odd, job):
    assert_same_rows(job(spark, odd), pricing_rows(duck_odd))
