import datetime as dt

import pytest

from starforge.operators.current import current_lines
from starforge.plans.demand import forecast_demand, forecast_part_demand

SHIPMENTS = "l_partkey long, l_shipdate date, l_quantity int"


def test_level_weighs_months_by_age(spark):
    shipments = spark.createDataFrame(
        [(1, dt.date(2020, 1, 5), 8), (1, dt.date(2020, 3, 9), 4), (1, dt.date(2020, 4, 1), 99),
         (1, None, 50), (2, dt.date(2020, 3, 1), None)], SHIPMENTS)
    parts = spark.createDataFrame([(1,), (2,)], "p_partkey long")
    rows = {(r.part_key, r.month): r for r in forecast_demand(shipments, parts, decay=0.5, horizon=2).collect()}
    assert set(rows) == {(p, dt.date(2020, m, 1)) for p in (1, 2) for m in (5, 6)}
    one, two = rows[1, dt.date(2020, 5, 1)], rows[2, dt.date(2020, 5, 1)]
    assert one.expected_quantity == pytest.approx((4 + 0.25 * 8) / 1.75)
    assert (one.months_of_history, two.months_of_history, two.expected_quantity) == (3, 0, 0.0)


def test_without_shipments_there_is_no_month_to_forecast(spark):
    parts = spark.createDataFrame([(1,)], "p_partkey long")
    assert forecast_demand(spark.createDataFrame([], SHIPMENTS), parts).count() == 0


def test_every_part_gets_every_month(spark, sf0001):
    rows = forecast_part_demand(spark, sf0001)
    parts = spark.read.parquet(f"{sf0001}/src_part.parquet").count()
    assert rows.count() == 3 * parts == rows.select("part_key", "month").distinct().count()


def test_copies_that_tie_twice_give_one_copy_for_any_columns(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 1, 1, 5, "B", "x"), (1, 1, 1, 1, 1, 1, 1, 7, "A", "y")],
        "l_orderkey int, l_linenumber int, loaded_at int, batch_id int, l_quantity int, l_extendedprice int, "
        "l_discount int, l_partkey int, l_shipmode string, l_comment string")
    whole = current_lines(lines).first()
    assert whole.l_partkey == 7
    for column in ("l_shipmode", "l_comment"):
        assert current_lines(lines, [column]).first()[column] == whole[column]
