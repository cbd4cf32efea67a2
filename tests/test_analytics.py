import pytest

from compare import assert_same_rows
from starforge.plans import analytics, landing, migration

CASES = [
    (analytics.quarterly_revenue_by_supplier_nation,
     analytics.QUARTERLY_REVENUE_BY_SUPPLIER_NATION_SQL),
    (analytics.revenue_rollup_by_region, analytics.REVENUE_ROLLUP_BY_REGION_SQL),
    (analytics.top_suppliers_per_nation, analytics.TOP_SUPPLIERS_PER_NATION_SQL),
    (analytics.customer_order_summary, analytics.CUSTOMER_ORDER_SUMMARY_SQL),
    (analytics.late_delivery_by_supplier, analytics.LATE_DELIVERY_BY_SUPPLIER_SQL),
    (analytics.late_lines_by_ship_mode, analytics.LATE_LINES_BY_SHIP_MODE_SQL),
    (analytics.customer_retention_by_cohort, analytics.CUSTOMER_RETENTION_BY_COHORT_SQL),
    (analytics.revenue_change_by_batch, analytics.REVENUE_CHANGE_BY_BATCH_SQL),
    (landing.landed_dimension_history, landing.LANDED_DIMENSION_HISTORY_SQL),
    (migration.compare_source_and_warehouse, migration.COMPARE_SOURCE_AND_WAREHOUSE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_at_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001.execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd.execute(sql).fetchall())


def test_rollup_levels_sum_to_total(spark, sf001):
    rows = analytics.revenue_rollup_by_region(spark, sf001).collect()
    total = [r.revenue for r in rows if r.level == 0]
    assert len(total) == 1
    for level in (1, 2):
        assert sum(r.revenue for r in rows if r.level == level) == total[0]
