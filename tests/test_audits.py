import pytest

from compare import assert_same_rows
from starforge.operators import audit
from starforge.plans import audits

CASES = [
    (audits.row_counts, audits.ROW_COUNTS_SQL),
    (audits.audit_primary_keys, audits.AUDIT_PRIMARY_KEYS_SQL),
    (audits.audit_foreign_keys, audits.AUDIT_FOREIGN_KEYS_SQL),
    (audits.reconcile_load_counts, audits.RECONCILE_LOAD_COUNTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_at_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001.execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd.execute(sql).fetchall())


def test_primary_key_audit_finds_injected_faults(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 1, "a"), (1, 1, "b"), (2, None, "c"), (3, 1, "d")],
        "k1 long, k2 int, v string")
    found = {r.key_text: r for r in audit.audit_primary_key(df, ["k1", "k2"], "t").collect()}
    assert set(found) == {"1|1", "2|"}
    assert (found["1|1"].rows, found["1|1"].distinct_rows, found["1|1"].has_null) == (3, 2, False)
    assert (found["2|"].rows, found["2|"].has_null) == (1, True)


def test_primary_key_audit_moves_no_whole_rows_and_tells_all_apart(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (1, 'a', TIMESTAMP '2024-01-01 00:00:00.000001'), (1, 'a', TIMESTAMP '2024-01-01 00:00:00.000002'),
        (2, NULL, NULL), (2, 'null', NULL), (2, '', NULL), (2, '', NULL), (3, 'a', NULL) AS t(k, wide, at)""")
    found = audit.audit_primary_key(df, ["k"], "t")
    assert {(r.key_text, r.rows, r.distinct_rows) for r in found.collect()} == {("1", 2, 2), ("2", 4, 3)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and not any("wide" in line for line in plan.splitlines() if "Aggregate" in line)


def test_foreign_key_audit_ignores_nulls_and_counts_repeats(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "fk long")
    parent = spark.createDataFrame([(1,), (2,)], "pk long")
    rows = audit.audit_foreign_key(child, ["fk"], parent, ["pk"], "c.fk->p").collect()
    assert [(r.reference, r.missing_key, r.child_rows) for r in rows] == [("c.fk->p", "9", 2)]


def test_reconcile_reports_shortfall(spark):
    expected = spark.createDataFrame([("a", 10), ("b", 0)], "name string, expected long")
    loaded = spark.createDataFrame([("a", 7), ("b", 3), ("c", 1)], "name string, loaded long")
    got = {r.name: r for r in audit.reconcile_counts(expected, loaded).collect()}
    assert (got["a"].difference, got["a"].ratio) == (-3, 0.7)
    assert got["b"].ratio is None
    assert (got["c"].expected, got["c"].difference) == (0, 1)
