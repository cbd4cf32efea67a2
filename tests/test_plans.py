"""Physical plans: pruned scans, pushed filters, map-side limits and no costly operators."""

import pytest

from starforge.plans import analytics, audits, decision, fulfilment, landing, pricing, star_tables

MODULES = [pricing, star_tables, decision, audits, analytics, landing, fulfilment]
READ_ONLY = [
    getattr(m, name[: -len("_SQL")].lower())
    for m in MODULES for name in dir(m)
    if name.endswith("_SQL") and hasattr(m, name[: -len("_SQL")].lower())
    and getattr(m, name[: -len("_SQL")].lower()).__module__ == m.__name__
    and name[: -len("_SQL")].lower() != "convert_landing_json"
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY, ids=[j.__name__ for j in READ_ONLY])
def test_no_cartesian_nested_loop_or_python(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, (job.__name__, bad)


def test_current_lines_collapse_copies_before_the_shuffle(spark, sf0001):
    plan = plan_of(pricing.supplier_pricing_report(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_line_scan_reads_only_used_columns(spark, sf0001):
    plan = plan_of(pricing.supplier_pricing_report(spark, sf0001))
    line_scans = [ln for ln in plan.splitlines() if "src_lineitem" in ln and "ReadSchema" in ln]
    assert line_scans
    for ln in line_scans:
        assert "l_comment" not in ln and "l_shipinstruct" not in ln


def test_order_and_customer_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(decision.shipping_priority_top_orders(spark, sf0001))
    assert "LessThan(o_orderdate,1995-03-15)" in plan
    assert "EqualTo(c_mktsegment,BUILDING)" in plan


def _hinted_subtrees(plan: str):
    lines = plan.splitlines()
    for i, ln in enumerate(lines):
        if "ResolvedHint" in ln and "broadcast" in ln:
            depth = len(ln) - len(ln.lstrip(" :+-|"))
            sub = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-|")) <= depth:
                    break
                sub.append(nxt)
            yield "\n".join(sub)


@pytest.mark.parametrize("job", READ_ONLY, ids=[j.__name__ for j in READ_ONLY])
def test_only_fixed_size_tables_are_broadcast_by_hint(spark, sf0001, job):
    analyzed = job(spark, sf0001)._jdf.queryExecution().analyzed().toString()
    for sub in _hinted_subtrees(analyzed):
        if "_frequent" in sub:  # Keys that hold a thousandth of all rows each: a thousand at most.
            continue
        scans = [ln for ln in sub.splitlines() if "Relation" in ln]
        assert scans, sub
        for ln in scans:
            cols = ln[ln.index("[") + 1: ln.index("]")].split(",")
            assert all(c.strip().startswith(("n_", "r_")) for c in cols), ln


def test_top_three_per_nation_is_limited_before_the_shuffle(spark, sf0001):
    plan = plan_of(analytics.top_suppliers_per_nation(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_suppliers_meet_sums_not_lines(spark, sf0001):
    """Jobs that report per supplier nation aggregate the lines before they join the suppliers."""
    from starforge.plans import analytics, decision
    jobs = (decision.volume_shipping_between_nations, decision.national_market_share, analytics.revenue_rollup_by_region,
            analytics.top_suppliers_per_nation, analytics.quarterly_revenue_by_supplier_nation)
    for job in jobs:
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan()
        lines = plan.toString().splitlines()
        joins = [i for i, text in enumerate(lines) if "Join" in text and "l_suppkey" in text]
        assert len(joins) == 1, (job.__name__, joins)
        below = lines[joins[0] + 1 : joins[0] + 6]
        assert any("Aggregate" in line for line in below), (job.__name__, below)
