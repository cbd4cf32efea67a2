import pytest

from compare import assert_same_rows
from plain_pricing import pricing_rows
from starforge.plans import pricing

CASES = [
    (pricing.customer_nation_pricing_star, pricing.CUSTOMER_NATION_PRICING_STAR_SQL),
    (pricing.pricing_summary_by_status, pricing.PRICING_SUMMARY_BY_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001.execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_reports_match_row_by_row_sums(spark, request, scale):
    folder, duck = request.getfixturevalue(scale), request.getfixturevalue(f"duck_{scale}")
    assert_same_rows(pricing.supplier_pricing_report(spark, folder), pricing_rows(duck))
    assert_same_rows(pricing.customer_nation_pricing(spark, folder), pricing_rows(duck, by_customer_nation=True))


def test_report_columns(spark, sf0001):
    df = pricing.supplier_pricing_report(spark, sf0001)
    assert df.columns == ["n_name", "s_name", "sum_qty", "sum_base_price", "sum_disc_price",
                          "sum_charge", "avg_qty", "avg_price", "avg_disc", "count_order"]
    types = dict(df.dtypes)
    assert types["sum_qty"] == "decimal(38,2)"
    assert types["sum_disc_price"] == "decimal(38,4)"
    assert types["sum_charge"] == "decimal(38,6)"
    assert types["avg_qty"] == "double"
    assert types["count_order"] == "bigint"
