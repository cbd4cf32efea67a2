import pytest

from compare import assert_same_rows
from starforge.plans import decision, star_tables

CASES = [
    (decision.shipping_priority_top_orders, decision.SHIPPING_PRIORITY_TOP_ORDERS_SQL),
    (decision.order_priority_checking, decision.ORDER_PRIORITY_CHECKING_SQL),
    (decision.local_supplier_volume, decision.LOCAL_SUPPLIER_VOLUME_SQL),
    (decision.forecast_revenue_change, decision.FORECAST_REVENUE_CHANGE_SQL),
    (decision.volume_shipping_between_nations, decision.VOLUME_SHIPPING_BETWEEN_NATIONS_SQL),
    (decision.national_market_share, decision.NATIONAL_MARKET_SHARE_SQL),
    (decision.product_type_profit, decision.PRODUCT_TYPE_PROFIT_SQL),
    (decision.returned_item_customers, decision.RETURNED_ITEM_CUSTOMERS_SQL),
    (decision.important_stock_parts, decision.IMPORTANT_STOCK_PARTS_SQL),
    (decision.shipping_modes_priority, decision.SHIPPING_MODES_PRIORITY_SQL),
    (decision.customer_order_distribution, decision.CUSTOMER_ORDER_DISTRIBUTION_SQL),
    (decision.promotion_effect, decision.PROMOTION_EFFECT_SQL),
    (decision.top_supplier_revenue, decision.TOP_SUPPLIER_REVENUE_SQL),
    (decision.parts_supplier_relationship, decision.PARTS_SUPPLIER_RELATIONSHIP_SQL),
    (decision.small_quantity_order_revenue, decision.SMALL_QUANTITY_ORDER_REVENUE_SQL),
    (decision.large_volume_customers, decision.LARGE_VOLUME_CUSTOMERS_SQL),
    (decision.discounted_revenue_rules, decision.DISCOUNTED_REVENUE_RULES_SQL),
    (decision.potential_part_promotion, decision.POTENTIAL_PART_PROMOTION_SQL),
    (decision.suppliers_kept_orders_waiting, decision.SUPPLIERS_KEPT_ORDERS_WAITING_SQL),
    (decision.global_sales_opportunity, decision.GLOBAL_SALES_OPPORTUNITY_SQL),
    (decision.minimum_cost_supplier, decision.MINIMUM_COST_SUPPLIER_SQL),
    (star_tables.dim_supplier, star_tables.DIM_SUPPLIER_SQL),
    (star_tables.dim_customer, star_tables.DIM_CUSTOMER_SQL),
    (star_tables.dim_part, star_tables.DIM_PART_SQL),
    (star_tables.dim_nation, star_tables.DIM_NATION_SQL),
    (star_tables.dim_date, star_tables.DIM_DATE_SQL),
    (star_tables.fact_lineitem, star_tables.FACT_LINEITEM_SQL),
    (star_tables.star_joined_lines, star_tables.STAR_JOINED_LINES_SQL),
    (star_tables.lines_in_catalogue, star_tables.LINES_IN_CATALOGUE_SQL),
    (star_tables.normalized_joined_lines, star_tables.NORMALIZED_JOINED_LINES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_at_sf001(spark, sf001, duck_sf001, job, sql):
    want = duck_sf001.execute(sql).fetchall()
    assert_same_rows(job(spark, sf001), want)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd.execute(sql).fetchall())
