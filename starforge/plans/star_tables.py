"""Star tables and joined line views as queries over the source extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import star
from starforge.operators.current import CURRENT_LINES_SQL, current_lines, offers
from starforge.operators.skew import frequent_keys, join_spread
from starforge.sources.tables import Tables


def dim_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Supplier dimension: each supplier with its nation's name and region key."""
    t = Tables(spark, root)
    return star.dim_supplier(t.src_supplier, t.nation)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: each customer with its nation's name."""
    t = Tables(spark, root)
    return star.dim_customer(t.src_customer, t.nation)


def dim_part(spark: SparkSession, root: str) -> DataFrame:
    """Part dimension: one row per part with its attributes."""
    return star.dim_part(Tables(spark, root).src_part)


def dim_nation(spark: SparkSession, root: str) -> DataFrame:
    """Nation dimension with its region's name."""
    t = Tables(spark, root)
    return star.dim_nation(t.nation, t.region)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar of every day from the first to the last line ship date."""
    return star.dim_date(Tables(spark, root).src_lineitem, "l_shipdate")


def fact_lineitem(spark: SparkSession, root: str) -> DataFrame:
    """Line fact: each current line that has an order, with the order's customer."""
    t = Tables(spark, root)
    return star.fact_lineitem(t.src_lineitem, t.src_orders)


def star_joined_lines_tables(t: Tables) -> DataFrame:
    """The fact joined to its supplier, customer and part dimensions, one wide row per line.

    A few suppliers may hold most lines, so the wide rows meet them in a join
    that deals the lines of frequent suppliers over many tasks.
    """
    cur = current_lines(t.src_lineitem, ["l_partkey", "l_suppkey", "l_shipdate",
                                         *star.FACT_MEASURES])
    orders = t.src_orders.select("o_orderkey", "o_custkey")
    fact = cur.join(orders, cur.l_orderkey == orders.o_orderkey, "inner")
    ds = star.dim_supplier(t.src_supplier, t.nation).select(
        "supplier_key", "s_name", F.col("n_name").alias("supplier_nation"))
    dc = star.dim_customer(t.src_customer, t.nation).select(
        "customer_key", F.col("n_name").alias("customer_nation"), "c_mktsegment")
    dp = t.src_part.select("p_partkey", "p_brand", "p_type")
    wide = (fact.join(dc, fact.o_custkey == dc.customer_key, "inner")
            .join(dp, fact.l_partkey == dp.p_partkey, "inner").where(F.col("l_suppkey").isNotNull()))
    joined = join_spread(wide, ds.withColumnRenamed("supplier_key", "l_suppkey"), "l_suppkey",
                         frequent_keys(t.src_lineitem, "l_suppkey"), ["l_orderkey", "l_linenumber"])
    return joined.select(
        F.col("l_orderkey").alias("lineitem_id"), "l_linenumber",
        F.col("l_shipdate").alias("ship_date"), "l_quantity", "l_extendedprice", "l_discount",
        "l_tax", "supplier_nation", "s_name", "customer_nation", "c_mktsegment", "p_brand",
        "p_type",
    )


def star_joined_lines(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per line joined to its supplier, customer and part."""
    return star_joined_lines_tables(Tables(spark, root))


def lines_in_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Current lines whose (part, supplier) pair is an offer, with the offer's stock and cost."""
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_partkey", "l_suppkey"])
    off = offers(t.src_partsupp, ["ps_availqty", "ps_supplycost"])
    joined = cur.join(off, (cur.l_partkey == off.ps_partkey)
                      & (cur.l_suppkey == off.ps_suppkey), "inner")
    return joined.select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey",
                         "ps_availqty", "ps_supplycost")


def normalized_joined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Six-table join: line, order, customer, customer nation, catalogue offer and supplier."""
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_partkey", "l_suppkey", "l_extendedprice",
                                         "l_discount"])
    orders = t.src_orders.select("o_orderkey", "o_custkey", "o_orderdate")
    cust = t.src_customer.select("c_custkey", "c_nationkey")
    nation = F.broadcast(t.nation.select("n_nationkey", F.col("n_name").alias("customer_nation")))
    order_side = (orders.join(cust, orders.o_custkey == cust.c_custkey, "inner")
                  .join(nation, F.col("c_nationkey") == nation.n_nationkey, "inner")
                  .select("o_orderkey", "o_orderdate", "c_custkey", "customer_nation"))
    off = offers(t.src_partsupp, ["ps_supplycost"])
    supp = t.src_supplier.select("s_suppkey", "s_name")
    joined = (cur.join(order_side, cur.l_orderkey == order_side.o_orderkey, "inner")
              .join(off, (cur.l_partkey == off.ps_partkey) & (cur.l_suppkey == off.ps_suppkey),
                    "inner")
              .join(supp, off.ps_suppkey == supp.s_suppkey, "inner"))
    return joined.select("l_orderkey", "l_linenumber", "o_orderdate", "c_custkey",
                         "customer_nation", "s_suppkey", "s_name", "ps_supplycost",
                         "l_extendedprice", "l_discount")


DIM_SUPPLIER_SQL = """
SELECT s.s_suppkey AS supplier_key, s.s_name, s.s_address, s.s_phone, s.s_acctbal,
       n.n_name, n.n_regionkey
FROM src_supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey
"""

DIM_CUSTOMER_SQL = """
SELECT c.c_custkey AS customer_key, c.c_name, c.c_address, c.c_phone, c.c_acctbal,
       c.c_mktsegment, n.n_name
FROM src_customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
"""

DIM_PART_SQL = """
SELECT p_partkey AS part_key, p_name, p_mfgr, p_brand, p_type, p_size, p_container, p_retailprice
FROM src_part
"""

DIM_NATION_SQL = """
SELECT n.n_nationkey AS nation_key, n.n_name, n.n_regionkey, r.r_name
FROM nation n JOIN region r ON n.n_regionkey = r.r_regionkey
"""

DIM_DATE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS full_date
  FROM (SELECT min(l_shipdate) AS lo, max(l_shipdate) AS hi FROM src_lineitem) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE b.lo IS NOT NULL)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
       full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day, CAST(quarter(full_date) AS INTEGER) AS quarter
FROM days
"""

FACT_LINEITEM_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT l.l_orderkey AS lineitem_id, l.l_linenumber, l.l_suppkey AS supplier_key,
       o.o_custkey AS customer_key, l.l_shipdate AS ship_date, l.l_quantity, l.l_extendedprice,
       l.l_discount, l.l_tax, l.l_returnflag, l.l_linestatus
FROM current_lines l JOIN src_orders o ON l.l_orderkey = o.o_orderkey
"""

STAR_JOINED_LINES_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT l.l_orderkey AS lineitem_id, l.l_linenumber, l.l_shipdate AS ship_date, l.l_quantity,
       l.l_extendedprice, l.l_discount, l.l_tax, sn.n_name AS supplier_nation, s.s_name,
       cn.n_name AS customer_nation, c.c_mktsegment, p.p_brand, p.p_type
FROM current_lines l
JOIN src_orders o ON l.l_orderkey = o.o_orderkey
JOIN src_supplier s ON l.l_suppkey = s.s_suppkey
JOIN nation sn ON s.s_nationkey = sn.n_nationkey
JOIN src_customer c ON o.o_custkey = c.c_custkey
JOIN nation cn ON c.c_nationkey = cn.n_nationkey
JOIN src_part p ON l.l_partkey = p.p_partkey
"""

LINES_IN_CATALOGUE_SQL = f"""
WITH {CURRENT_LINES_SQL},
offers AS (SELECT DISTINCT * FROM src_partsupp)
SELECT l.l_orderkey, l.l_linenumber, l.l_partkey, l.l_suppkey, ps.ps_availqty, ps.ps_supplycost
FROM current_lines l JOIN offers ps ON l.l_partkey = ps.ps_partkey AND l.l_suppkey = ps.ps_suppkey
"""

NORMALIZED_JOINED_LINES_SQL = f"""
WITH {CURRENT_LINES_SQL},
offers AS (SELECT DISTINCT * FROM src_partsupp)
SELECT l.l_orderkey, l.l_linenumber, o.o_orderdate, c.c_custkey, n.n_name AS customer_nation,
       s.s_suppkey, s.s_name, ps.ps_supplycost, l.l_extendedprice, l.l_discount
FROM current_lines l
JOIN src_orders o ON l.l_orderkey = o.o_orderkey
JOIN src_customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN offers ps ON l.l_partkey = ps.ps_partkey AND l.l_suppkey = ps.ps_suppkey
JOIN src_supplier s ON ps.ps_suppkey = s.s_suppkey
"""
