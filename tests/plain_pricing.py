"""The pricing reports worked out row by row in plain Python, to compare jobs with."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal

from starforge.operators.current import CURRENT_LINES_SQL


def _summary(rows):
    """The ten measures of some (quantity, price, discount, tax) rows; a null adds nothing."""
    def total(values):
        values = [v for v in values if v is not None]
        return (sum(values, Decimal(0)) if values else None), len(values)

    quantity, price, discount = (total(r[i] for r in rows) for i in range(3))
    net = [None if r[1] is None or r[2] is None else r[1] * (1 - r[2]) for r in rows]
    charge = [None if n is None or r[3] is None else n * (1 + r[3]) for n, r in zip(net, rows)]
    means = [float(t) / n if n else None for t, n in (quantity, price, discount)]
    return (quantity[0], price[0], total(net)[0], total(charge)[0], *means, len(rows))


def pricing_rows(con, by_customer_nation=False):
    """Pricing per supplier nation and name, or per customer nation and supplier name.

    The second counts lines shipped by 1998-09-02 whose part the supplier offers.
    """
    nations = dict(con.execute("SELECT n_nationkey, n_name FROM nation").fetchall())
    suppliers = {k: (name, nations.get(n)) for k, name, n in con.execute("SELECT s_suppkey, s_name, s_nationkey FROM src_supplier").fetchall()}
    customers = {k: nations.get(n) for k, n in con.execute("SELECT c_custkey, c_nationkey FROM src_customer").fetchall()}
    orders = dict(con.execute("SELECT o_orderkey, o_custkey FROM src_orders").fetchall())
    offers = defaultdict(int)
    for part, supplier in con.execute("SELECT ps_partkey, ps_suppkey FROM (SELECT DISTINCT * FROM src_partsupp)").fetchall():
        offers[part, supplier] += 1
    groups = defaultdict(list)
    lines = con.execute(
        f"WITH {CURRENT_LINES_SQL} SELECT l_orderkey, l_partkey, l_suppkey, l_shipdate, l_quantity, l_extendedprice, l_discount, l_tax FROM current_lines"
    ).fetchall()
    for order, part, supplier, shipped, *measures in lines:
        customer_nation = customers.get(orders.get(order))
        if supplier not in suppliers or customer_nation is None:
            continue
        name, supplier_nation = suppliers[supplier]
        if by_customer_nation:
            if shipped is not None and shipped <= date(1998, 9, 2):
                groups[customer_nation, name] += [measures] * offers[part, supplier]
        elif supplier_nation is not None:
            groups[supplier_nation, name].append(measures)
    return [(*key, *_summary(rows)) for key, rows in groups.items() if rows]
