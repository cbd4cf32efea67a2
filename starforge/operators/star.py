"""Star schema construction: dimensions, the line fact and star joins.

Only nation and region are broadcast explicitly: they hold one row per
nation or region whatever the scale. Supplier, customer, part and order
tables grow with the data, so their joins are left to Spark, whose
adaptive execution broadcasts a side only after measuring it below
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merges,
splitting skewed partitions (one supplier carries a tenth of the lines).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.current import current_lines

FACT_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax",
                 "l_returnflag", "l_linestatus")


def dim_supplier(supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """Each supplier with its nation's name and region key; no nation, no row."""
    n = F.broadcast(nation.select("n_nationkey", "n_name", "n_regionkey"))
    return supplier.join(n, supplier.s_nationkey == n.n_nationkey, "inner").select(
        F.col("s_suppkey").alias("supplier_key"), "s_name", "s_address", "s_phone",
        "s_acctbal", "n_name", "n_regionkey",
    )


def dim_customer(customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Each customer with its nation's name; no nation, no row."""
    n = F.broadcast(nation.select("n_nationkey", "n_name"))
    return customer.join(n, customer.c_nationkey == n.n_nationkey, "inner").select(
        F.col("c_custkey").alias("customer_key"), "c_name", "c_address", "c_phone",
        "c_acctbal", "c_mktsegment", "n_name",
    )


def dim_part(part: DataFrame) -> DataFrame:
    """One row per part with its attributes, unchanged."""
    return part.select(
        F.col("p_partkey").alias("part_key"), "p_name", "p_mfgr", "p_brand", "p_type",
        "p_size", "p_container", "p_retailprice",
    )


def dim_nation(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Each nation with its region's name."""
    r = F.broadcast(region.select("r_regionkey", "r_name"))
    return nation.join(r, nation.n_regionkey == r.r_regionkey, "inner").select(
        F.col("n_nationkey").alias("nation_key"), "n_name", "n_regionkey", "r_name",
    )


def dim_date(df: DataFrame, date_col: str = "l_shipdate") -> DataFrame:
    """Every calendar day from the least to the greatest non-null ``date_col``.

    The bounds are one global aggregate (a map-side combine per task); the
    days are generated on the executors by ``explode(sequence(lo, hi))``,
    so the calendar grows with the date range only, never with the rows.
    """
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    return days.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100
         + F.dayofmonth("full_date")).cast("int").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        F.quarter("full_date").alias("quarter"),
    )


def fact_lines(lines: DataFrame, orders: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Current lines with ``columns`` joined to their order's customer.

    Lines without an order drop; ``o_custkey`` may be null. The orders
    side carries only its two columns into the sort-merge join.
    """
    cur = current_lines(lines, ["l_orderkey", *columns])
    o = orders.select("o_orderkey", "o_custkey")
    return cur.join(o, cur.l_orderkey == o.o_orderkey, "inner").drop("o_orderkey")


def fact_lineitem(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The line fact: one row per current line that has an order."""
    f = fact_lines(lines, orders, ["l_suppkey", "l_shipdate", *FACT_MEASURES])
    return f.select(
        F.col("l_orderkey").alias("lineitem_id"), "l_linenumber",
        F.col("l_suppkey").alias("supplier_key"), F.col("o_custkey").alias("customer_key"),
        F.col("l_shipdate").alias("ship_date"), *FACT_MEASURES,
    )


def star_join(fact: DataFrame, dimensions: dict[str, DataFrame],
              keys: dict[str, tuple[str, str]]) -> DataFrame:
    """Inner-join ``fact`` to each named dimension on ``keys[name]``.

    ``keys`` maps a dimension name to ``(fact column, dimension column)``;
    rows with a null or unmatched key drop.
    """
    out = fact
    for name, dim in dimensions.items():
        fact_col, dim_col = keys[name]
        out = out.join(dim, out[fact_col] == dim[dim_col], "inner")
    return out


def valid_customer_keys(customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Keys of customers that have a nation (the customer dimension's keys)."""
    n = F.broadcast(nation.select("n_nationkey"))
    return customer.join(n, customer.c_nationkey == n.n_nationkey, "left_semi").select(
        F.col("c_custkey").alias("customer_key"))


def star_lines(tables, columns: Iterable[str], with_supplier: bool = True) -> DataFrame:
    """Current lines that survive the star joins, with their supplier key.

    A line survives when it has an order, its customer has a nation and its
    supplier has a nation. Customer and supplier keys are unique, so these
    joins only filter; they are semi joins that carry no dimension columns.
    The customer filter is applied to orders, which are a quarter of the
    lines, before the lines meet them. Callers that sum per supplier and join
    the suppliers afterwards pass ``with_supplier=False`` and spare the lines
    that join.
    """
    cur = current_lines(tables.src_lineitem, ["l_orderkey", "l_suppkey", *columns])
    orders = tables.src_orders.select("o_orderkey", "o_custkey")
    custs = valid_customer_keys(tables.src_customer, tables.nation)
    orders = orders.join(custs, orders.o_custkey == custs.customer_key, "left_semi")
    lines = cur.join(orders, cur.l_orderkey == orders.o_orderkey, "inner").drop("o_orderkey")
    if not with_supplier:
        return lines
    supp = dim_supplier(tables.src_supplier, tables.nation).select("supplier_key")
    return lines.join(supp, lines.l_suppkey == supp.supplier_key, "left_semi")
