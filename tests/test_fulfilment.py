"""Backlog, stock and baskets against SQL and their own laws."""

from __future__ import annotations

import re

import pytest

from compare import assert_same_rows
from starforge.plans import fulfilment

CASES = [
    (fulfilment.daily_order_backlog, fulfilment.DAILY_ORDER_BACKLOG_SQL),
    (fulfilment.allocate_stock_to_open_lines, fulfilment.ALLOCATE_STOCK_TO_OPEN_LINES_SQL),
    (fulfilment.parts_bought_together, fulfilment.PARTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, scale, job, sql):
    df = job(spark, request.getfixturevalue(scale))
    assert_same_rows(df, request.getfixturevalue(f"duck_{scale}").execute(sql).fetchall())


def test_backlog_works_out_current_lines_once(spark, sf0001):
    plan = fulfilment.daily_order_backlog(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet [l_orderkey") == 1


def test_pairs_are_dealt_to_tasks_by_their_number(spark, sf0001, monkeypatch):
    few = fulfilment.parts_bought_together(spark, sf0001)
    monkeypatch.setattr(fulfilment, "TASK_PAIRS", 500)
    many = fulfilment.parts_bought_together(spark, sf0001)
    parts = [re.search(r"RepartitionByExpression \[part_a#\d+L, part_b#\d+L\], (\d+)", df._jdf.queryExecution().optimizedPlan().toString()) for df in (few, many)]
    assert int(parts[0][1]) == 1 and int(parts[1][1]) > 4
    assert sorted(few.collect()) == sorted(many.collect())
