from compare import assert_same_rows
from starforge.operators.current import CURRENT_LINES_SQL
from starforge.plans import star_sql
from starforge.sources.tables import Tables


def test_quarterly_shipments(spark, sf001, duck_sf001):
    want = duck_sf001.execute(f"""
        WITH {CURRENT_LINES_SQL}
        SELECT quarter(l_shipdate), r_name, count(*), CAST(sum(l_quantity) AS DECIMAL(38,2)), min(l_shipdate)
        FROM region, nation, src_customer, src_orders, current_lines
        WHERE r_regionkey = n_regionkey AND n_nationkey = c_nationkey AND c_custkey = o_custkey
          AND o_orderkey = l_orderkey AND year(l_shipdate) = 1996
        GROUP BY ALL""").fetchall()
    assert_same_rows(star_sql.star_sql(spark, sf001), want)


def test_named_parameters(spark, sf0001):
    views = star_sql.star_views(Tables(spark, sf0001))
    df = star_sql.run_star_sql(
        spark, views, "SELECT count(*) AS n FROM fact_lineitem WHERE ship_date <= :cutoff",
        {"cutoff": "1998-09-02"})
    all_rows = views["fact_lineitem"].where("ship_date <= DATE'1998-09-02'").count()
    assert df.first().n == all_rows
