import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from starforge.plans import landing

CASES = [
    (landing.dedup_landed_dimensions, landing.DEDUP_LANDED_DIMENSIONS_SQL),
    (landing.landing_rerun_profile, landing.LANDING_RERUN_PROFILE_SQL),
    (landing.quarantine_bad_lines, landing.QUARANTINE_BAD_LINES_SQL),
    (landing.convert_landing_json, landing.CONVERT_LANDING_JSON_SQL),
    (landing.landed_supplier_pricing, landing.LANDED_SUPPLIER_PRICING_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_at_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001.execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd.execute(sql).fetchall())


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "folder string, file_name string, line_no int, line string, landed_at timestamp")


def test_classifies_hand_made_lines(spark, tmp_path):
    import datetime as dt
    t0 = dt.datetime(2020, 1, 1)
    t1 = dt.datetime(2020, 1, 2)
    # Made-up landed lines: good, truncated, blank, an array, a re-landing and a keyless object.
    rows = [
        ("dim_supplier", "dim_supplier/a", 1, '{"supplier_key": 1, "s_name": "A", "s_acctbal": 1.5}', t0),
        ("dim_supplier", "dim_supplier/a", 2, '{"supplier_key": 2, "s_na', t0),
        ("dim_supplier", "dim_supplier/a", 3, "   ", t0),
        ("dim_supplier", "dim_supplier/a", 4, '[{"supplier_key": 3}]', t0),
        ("dim_supplier", "dim_supplier/b", 1, '{"supplier_key": 1, "s_name": "A2", "s_acctbal": 2.5, "extra": 1}', t1),
        ("dim_supplier", "dim_supplier/b", 2, '{"s_name": "no key"}', t1),
        ("dim_customer", "dim_customer/c", 1, '{"customer_key": 9, "c_name": "C"}', t0),
    ]
    lines = _lines(spark, rows)
    totals = {r.folder: r for r in landing.convert_landing(lines, str(tmp_path / "out")).collect()}
    sup = totals["dim_supplier"]
    assert (sup.files, sup.rows, sup.rejects, sup.skipped) == (2, 3, 2, 1)
    assert sup.rows + sup.rejects + sup.skipped == 6
    written = spark.read.parquet(str(tmp_path / "out" / "dim_supplier"))
    assert written.count() == 3
    rejects = spark.read.parquet(str(tmp_path / "out" / "dim_supplier_rejects"))
    assert sorted(r.line_no for r in rejects.collect()) == [2, 4]

    latest = {(r.folder, r.entity_key): r for r in landing.dedup_landed(lines).collect()}
    assert latest[("dim_supplier", 1)].name == "A2"
    assert latest[("dim_supplier", 1)].landings == 2
    assert str(latest[("dim_supplier", 1)].acctbal) == "2.50"

    bad = {(r.file_name, r.line_no): r.reason for r in landing.bad_lines(lines).collect()}
    assert bad == {("dim_supplier/a", 2): "unparsable", ("dim_supplier/a", 4): "unparsable",
                   ("dim_supplier/b", 2): "missing key"}


def test_empty_folder_fails_and_keeps_old_output(spark, tmp_path):
    import datetime as dt
    out = str(tmp_path / "out")
    good = _lines(spark, [
        ("dim_supplier", "dim_supplier/a", 1, '{"supplier_key": 1}', dt.datetime(2020, 1, 1)),
        ("dim_customer", "dim_customer/a", 1, '{"customer_key": 1}', dt.datetime(2020, 1, 1)),
    ])
    landing.convert_landing(good, out).collect()
    only_customers = good.where(F.col("folder") == "dim_customer")
    with pytest.raises(ValueError):
        landing.convert_landing(only_customers, out, folders=("dim_supplier",))
    assert spark.read.parquet(f"{out}/dim_supplier").count() == 1


def test_dedup_is_idempotent_on_output_plus_input(spark, sf0001):
    from starforge.sources.tables import Tables
    lines = Tables(spark, sf0001).landing_json
    once = landing.dedup_landed(lines)
    twice = landing.dedup_landed(lines.unionByName(lines))
    key = ["folder", "entity_key", "name", "nation_name", "acctbal", "phone"]
    assert sorted(once.select(*key).collect()) == sorted(twice.select(*key).collect())


def test_landing_again_leaves_landed_pricing_unchanged(spark, sf001, tmp_path):
    import os
    import shutil
    root = str(tmp_path / "relanded")
    os.makedirs(root)
    for name in os.listdir(sf001):
        if name.startswith(("src_", "nation", "region")):
            shutil.copyfile(f"{sf001}/{name}", f"{root}/{name}")
    lines = spark.read.parquet(f"{sf001}/landing_json.parquet")
    # Made-up rerun: every landed line is landed once more, a day later, under new file names.
    again = (lines.withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 DAY"))
             .withColumn("file_name", F.concat(F.col("file_name"), F.lit("-rerun"))))
    lines.unionByName(again).write.mode("overwrite").parquet(f"{root}/landing_json.parquet")
    before = landing.landed_supplier_pricing(spark, sf001)
    after = landing.landed_supplier_pricing(spark, root)
    assert before.count() > 0
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    doubled = {r.entity_key: r.landings for r in landing.dedup_landed_dimensions(spark, root)
               .where("folder = 'dim_supplier'").collect()}
    once = {r.entity_key: r.landings for r in landing.dedup_landed_dimensions(spark, sf001)
            .where("folder = 'dim_supplier'").collect()}
    assert doubled == {k: 2 * v for k, v in once.items()}


def test_a_line_is_exactly_one_object(spark):
    from starforge.sources.landing import LANDINGS, parse_lines
    # Made-up landed lines: two objects, text after one, an ill-typed field, a good one.
    texts = ['{"supplier_key": 1} {"supplier_key": 2}', '{"supplier_key": 3} junk }',
             '{"supplier_key": 4, "n_regionkey": "x"}', ' {"supplier_key": 5} ']
    rows = spark.createDataFrame([("dim_supplier", "f", i, t, None) for i, t in enumerate(texts)],
                                 "folder string, file_name string, line_no int, line string, landed_at timestamp")
    got = parse_lines(rows, LANDINGS["dim_supplier"]).orderBy("line_no").collect()
    assert [(r.status, r.supplier_key) for r in got] == [("rejected", None), ("rejected", None), ("parsed", 4), ("parsed", 5)]
