"""Pricing reports: the supplier pricing report and its customer-nation variants.

All four reports return the same ten columns: the grouping columns, four
exact decimal sums, three means and the number of joined lines. Each plan
aggregates lines by supplier key (or customer nation and supplier key)
first, so the line-sized data shrinks to one row per key in every map
task before any dimension join; the dimension joins and the final
grouping by name then work on a table the size of the supplier list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.measures import (PRICING_SELECT_SQL, pricing_final, pricing_partials,
                                          shipped_by)
from starforge.operators.current import CURRENT_LINES_SQL, current_lines, offers
from starforge.operators.star import dim_supplier, valid_customer_keys
from starforge.sources.tables import Tables

MEASURE_COLUMNS = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
SHIP_CUTOFF = dt.date(1998, 9, 2)


def supplier_pricing(tables: Tables) -> DataFrame:
    """Pricing measures of all current lines per supplier name and nation.

    A line counts when it has an order whose customer has a nation and a
    supplier that has a nation, as in the star schema's inner joins.
    """
    cur = current_lines(tables.src_lineitem, ["l_suppkey", *MEASURE_COLUMNS])
    orders = tables.src_orders.select("o_orderkey", "o_custkey")
    custs = valid_customer_keys(tables.src_customer, tables.nation)
    orders = orders.join(custs, orders.o_custkey == custs.customer_key, "left_semi")
    lines = cur.join(orders, cur.l_orderkey == orders.o_orderkey, "left_semi")
    per_supplier = pricing_partials(lines, ["l_suppkey"])
    ds = dim_supplier(tables.src_supplier, tables.nation).select("supplier_key", "s_name", "n_name")
    joined = per_supplier.join(ds, per_supplier.l_suppkey == ds.supplier_key, "inner")
    return pricing_final(joined, ["n_name", "s_name"])


def supplier_pricing_star(fact: DataFrame, dim_supplier_df: DataFrame,
                          dim_customer_df: DataFrame) -> DataFrame:
    """The same report answered from published star tables."""
    f = fact.join(dim_customer_df.select("customer_key"), "customer_key", "left_semi")
    per_supplier = pricing_partials(f, ["supplier_key"])
    ds = dim_supplier_df.select("supplier_key", "s_name", "n_name")
    return pricing_final(per_supplier.join(ds, "supplier_key", "inner"), ["n_name", "s_name"])


def customer_nation_pricing_tables(tables: Tables, cutoff: dt.date = SHIP_CUTOFF) -> DataFrame:
    """Per customer nation and supplier name, over the normalized tables.

    Lines shipped on or before ``cutoff`` whose (part, supplier) pair is an
    offer in the catalogue; the customer's nation names the group.
    """
    cur = current_lines(tables.src_lineitem,
                        ["l_partkey", "l_suppkey", "l_shipdate", *MEASURE_COLUMNS])
    cur = cur.where(shipped_by(cutoff))
    orders = tables.src_orders.select("o_orderkey", "o_custkey")
    cust = tables.src_customer.select("c_custkey", "c_nationkey")
    nation = F.broadcast(tables.nation.select("n_nationkey", "n_name"))
    order_nation = orders.join(cust, orders.o_custkey == cust.c_custkey, "inner").select(
        "o_orderkey", "c_nationkey")
    lines = cur.join(order_nation, cur.l_orderkey == order_nation.o_orderkey, "inner")
    off = offers(tables.src_partsupp)
    lines = lines.join(off, (lines.l_partkey == off.ps_partkey)
                       & (lines.l_suppkey == off.ps_suppkey), "left_semi")
    partial = pricing_partials(lines, ["c_nationkey", "l_suppkey"])
    supp = tables.src_supplier.select("s_suppkey", "s_name")
    joined = (partial.join(supp, partial.l_suppkey == supp.s_suppkey, "inner")
              .join(nation, partial.c_nationkey == nation.n_nationkey, "inner"))
    return pricing_final(joined, ["n_name", "s_name"])


def customer_nation_pricing_star_tables(tables: Tables, cutoff: dt.date = SHIP_CUTOFF) -> DataFrame:
    """The customer-nation report answered through the star's dimensions.

    The catalogue is not consulted; the supplier must have a nation.
    """
    cur = current_lines(tables.src_lineitem, ["l_suppkey", "l_shipdate", *MEASURE_COLUMNS])
    cur = cur.where(shipped_by(cutoff))
    orders = tables.src_orders.select("o_orderkey", "o_custkey")
    cust = tables.src_customer.select("c_custkey", "c_nationkey")
    nation = F.broadcast(tables.nation.select("n_nationkey", "n_name"))
    order_nation = orders.join(cust, orders.o_custkey == cust.c_custkey, "inner").select(
        "o_orderkey", "c_nationkey")
    lines = cur.join(order_nation, cur.l_orderkey == order_nation.o_orderkey, "inner")
    partial = pricing_partials(lines, ["c_nationkey", "l_suppkey"])
    ds = dim_supplier(tables.src_supplier, tables.nation).select("supplier_key", "s_name")
    joined = (partial.join(ds, partial.l_suppkey == ds.supplier_key, "inner")
              .join(nation, partial.c_nationkey == nation.n_nationkey, "inner"))
    return pricing_final(joined, ["n_name", "s_name"])


def pricing_summary_by_status_tables(tables: Tables, cutoff: dt.date = SHIP_CUTOFF) -> DataFrame:
    """Pricing summary per return flag and line status of lines shipped by ``cutoff``."""
    cur = current_lines(tables.src_lineitem,
                        ["l_returnflag", "l_linestatus", "l_shipdate", *MEASURE_COLUMNS])
    cur = cur.where(shipped_by(cutoff))
    return pricing_final(pricing_partials(cur, ["l_returnflag", "l_linestatus"]),
                         ["l_returnflag", "l_linestatus"])


def supplier_pricing_report(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: pricing measures per supplier name and supplier nation."""
    return supplier_pricing(Tables(spark, root))


def customer_nation_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Pricing per customer nation and supplier name over the normalized tables."""
    return customer_nation_pricing_tables(Tables(spark, root))


def customer_nation_pricing_star(spark: SparkSession, root: str) -> DataFrame:
    """Pricing per customer nation and supplier name over the star's joins."""
    return customer_nation_pricing_star_tables(Tables(spark, root))


def pricing_summary_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Pricing summary per return flag and line status up to 1998-09-02."""
    return pricing_summary_by_status_tables(Tables(spark, root))


CUSTOMER_NATION_PRICING_STAR_SQL = f"""
WITH {CURRENT_LINES_SQL},
dim_supplier AS (SELECT s.s_suppkey AS supplier_key, s.s_name, n.n_name
                 FROM src_supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey),
dim_customer AS (SELECT c.c_custkey AS customer_key, n.n_name
                 FROM src_customer c JOIN nation n ON c.c_nationkey = n.n_nationkey),
fact AS (SELECT l.*, o.o_custkey FROM current_lines l JOIN src_orders o ON l.l_orderkey = o.o_orderkey
         WHERE l.l_shipdate <= DATE '1998-09-02')
SELECT dc.n_name, ds.s_name, {PRICING_SELECT_SQL}
FROM fact l
JOIN dim_supplier ds ON l.l_suppkey = ds.supplier_key
JOIN dim_customer dc ON l.o_custkey = dc.customer_key
GROUP BY dc.n_name, ds.s_name
"""

PRICING_SUMMARY_BY_STATUS_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT l.l_returnflag, l.l_linestatus, {PRICING_SELECT_SQL}
FROM current_lines l
WHERE l.l_shipdate <= DATE '1998-09-02'
GROUP BY l.l_returnflag, l.l_linestatus
"""
