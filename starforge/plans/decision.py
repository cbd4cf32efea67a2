"""Decision-support queries over the normalized extracts.

Each query reads current lines and the other extracts it needs. Filters
sit next to the scans so Parquet skips what it can; lines are aggregated
by the narrowest key before they meet a dimension; thresholds against a
mean are compared exactly (``x < 0.2 × sum / n`` as ``5·x·n < sum``);
scalar thresholds are scalar subqueries, which Spark evaluates once and
inlines, never a cross join. Top-k results end in ``orderBy().limit()``,
which Spark runs as a per-partition top-k merged once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.measures import REVENUE, discounted_price, revenue_sum
from starforge.functions.text import contains_in_order
from starforge.operators.current import CURRENT_LINES_SQL, current_lines, offers
from starforge.sources.tables import Tables

D = dt.date


def _nations_in_region(t: Tables, region: str) -> DataFrame:
    r = t.region.where(F.col("r_name") == region).select("r_regionkey")
    return F.broadcast(t.nation.join(F.broadcast(r), t.nation.n_regionkey == r.r_regionkey,
                                     "left_semi"))


def _nation_named(t: Tables, name: str) -> DataFrame:
    return F.broadcast(t.nation.where(F.col("n_name") == name).select("n_nationkey"))


# ---------------------------------------------------------------- shipping priority
def shipping_priority_top_orders(spark: SparkSession, root: str) -> DataFrame:
    """The ten unshipped BUILDING-segment orders with the highest revenue as of 1995-03-15."""
    t = Tables(spark, root)
    day = D(1995, 3, 15)
    cust = t.src_customer.where(F.col("c_mktsegment") == "BUILDING").select("c_custkey")
    orders = (t.src_orders.where(F.col("o_orderdate") < F.lit(day))
              .select("o_orderkey", "o_custkey", "o_orderdate", "o_shippriority"))
    orders = orders.join(cust, orders.o_custkey == cust.c_custkey, "left_semi")
    cur = current_lines(t.src_lineitem, ["l_shipdate", "l_extendedprice", "l_discount"])
    per_order = (cur.where(F.col("l_shipdate") > F.lit(day))
                 .groupBy("l_orderkey").agg(revenue_sum().alias("revenue")))
    joined = per_order.join(orders, per_order.l_orderkey == orders.o_orderkey, "inner")
    return (joined.select("l_orderkey", "revenue", "o_orderdate", "o_shippriority")
            .orderBy(F.col("revenue").desc_nulls_last(), "o_orderdate", "l_orderkey")
            .limit(10))


SHIPPING_PRIORITY_TOP_ORDERS_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT l.l_orderkey, CAST(sum(l.l_extendedprice * (1 - l.l_discount)) AS DECIMAL(38,4)) AS revenue,
       o.o_orderdate, o.o_shippriority
FROM src_customer c, src_orders o, current_lines l
WHERE c.c_mktsegment = 'BUILDING' AND c.c_custkey = o.o_custkey AND l.l_orderkey = o.o_orderkey
  AND o.o_orderdate < DATE '1995-03-15' AND l.l_shipdate > DATE '1995-03-15'
GROUP BY l.l_orderkey, o.o_orderdate, o.o_shippriority
ORDER BY revenue DESC NULLS LAST, o.o_orderdate, l.l_orderkey
LIMIT 10
"""


# ---------------------------------------------------------------- order priority
def order_priority_checking(spark: SparkSession, root: str) -> DataFrame:
    """Orders of 1993-Q3 with a line received after its commit date, per priority."""
    t = Tables(spark, root)
    orders = t.src_orders.where((F.col("o_orderdate") >= F.lit(D(1993, 7, 1)))
                                & (F.col("o_orderdate") < F.lit(D(1993, 10, 1))))
    cur = current_lines(t.src_lineitem, ["l_commitdate", "l_receiptdate"])
    late = cur.where(F.col("l_commitdate") < F.col("l_receiptdate")).select("l_orderkey")
    kept = orders.join(late, orders.o_orderkey == late.l_orderkey, "left_semi")
    return kept.groupBy("o_orderpriority").agg(F.count(F.lit(1)).alias("order_count"))


ORDER_PRIORITY_CHECKING_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT o.o_orderpriority, count(*) AS order_count
FROM src_orders o
WHERE o.o_orderdate >= DATE '1993-07-01' AND o.o_orderdate < DATE '1993-10-01'
  AND EXISTS (SELECT 1 FROM current_lines l
              WHERE l.l_orderkey = o.o_orderkey AND l.l_commitdate < l.l_receiptdate)
GROUP BY o.o_orderpriority
"""


# ---------------------------------------------------------------- local supplier volume
def local_supplier_volume(spark: SparkSession, root: str) -> DataFrame:
    """1994 revenue in Asia from lines whose customer and supplier share a nation."""
    t = Tables(spark, root)
    asia = _nations_in_region(t, "ASIA").select("n_nationkey", "n_name")
    orders = t.src_orders.where((F.col("o_orderdate") >= F.lit(D(1994, 1, 1)))
                                & (F.col("o_orderdate") < F.lit(D(1995, 1, 1))))
    # Customers outside the region drop before any order or line is moved for them.
    cust = t.src_customer.select("c_custkey", "c_nationkey")
    cust = cust.join(asia, cust.c_nationkey == asia.n_nationkey, "left_semi")
    order_nation = orders.join(cust, orders.o_custkey == cust.c_custkey, "inner").select(
        "o_orderkey", "c_nationkey")
    cur = current_lines(t.src_lineitem, ["l_suppkey", "l_extendedprice", "l_discount"])
    lines = cur.join(order_nation, cur.l_orderkey == order_nation.o_orderkey, "inner")
    partial = lines.groupBy("l_suppkey", "c_nationkey").agg(
        F.sum(discounted_price()).alias("rev"))
    supp = t.src_supplier.select("s_suppkey", "s_nationkey")
    joined = (partial.join(supp, (partial.l_suppkey == supp.s_suppkey)
                           & (partial.c_nationkey == supp.s_nationkey), "inner")
              .join(asia, F.col("s_nationkey") == asia.n_nationkey, "inner"))
    return joined.groupBy("n_name").agg(F.sum("rev").cast(REVENUE).alias("revenue"))


LOCAL_SUPPLIER_VOLUME_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT n.n_name, CAST(sum(l.l_extendedprice * (1 - l.l_discount)) AS DECIMAL(38,4)) AS revenue
FROM src_customer c, src_orders o, current_lines l, src_supplier s, nation n, region r
WHERE c.c_custkey = o.o_custkey AND l.l_orderkey = o.o_orderkey AND l.l_suppkey = s.s_suppkey
  AND c.c_nationkey = s.s_nationkey AND s.s_nationkey = n.n_nationkey
  AND n.n_regionkey = r.r_regionkey AND r.r_name = 'ASIA'
  AND o.o_orderdate >= DATE '1994-01-01' AND o.o_orderdate < DATE '1995-01-01'
GROUP BY n.n_name
"""


# ---------------------------------------------------------------- forecast revenue change
def forecast_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    """Revenue that 1994 discounts of 0.05 to 0.07 on lines under 24 units brought."""
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_shipdate", "l_discount", "l_quantity",
                                         "l_extendedprice"])
    kept = cur.where((F.col("l_shipdate") >= F.lit(D(1994, 1, 1)))
                     & (F.col("l_shipdate") < F.lit(D(1995, 1, 1)))
                     & F.col("l_discount").between(F.lit(0.05).cast("decimal(5,2)"),
                                                   F.lit(0.07).cast("decimal(5,2)"))
                     & (F.col("l_quantity") < 24))
    return kept.agg(F.sum(F.col("l_extendedprice") * F.col("l_discount")).cast(REVENUE)
                    .alias("revenue"))


FORECAST_REVENUE_CHANGE_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT CAST(sum(l_extendedprice * l_discount) AS DECIMAL(38,4)) AS revenue
FROM current_lines
WHERE l_shipdate >= DATE '1994-01-01' AND l_shipdate < DATE '1995-01-01'
  AND l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24
"""


# ---------------------------------------------------------------- volume shipping
def volume_shipping_between_nations(spark: SparkSession, root: str) -> DataFrame:
    """Yearly 1995-1996 revenue shipped between NATION_6 and NATION_7, both ways."""
    t = Tables(spark, root)
    pair = ("NATION_6", "NATION_7")
    nat = F.broadcast(t.nation.where(F.col("n_name").isin(*pair)).select("n_nationkey", "n_name"))
    supp = t.src_supplier.join(nat, t.src_supplier.s_nationkey == nat.n_nationkey, "inner").select(
        "s_suppkey", F.col("n_name").alias("supp_nation"))
    cust = t.src_customer.join(nat, t.src_customer.c_nationkey == nat.n_nationkey, "inner").select(
        "c_custkey", F.col("n_name").alias("cust_nation"))
    orders = t.src_orders.select("o_orderkey", "o_custkey")
    order_side = orders.join(cust, orders.o_custkey == cust.c_custkey, "inner").select(
        "o_orderkey", "cust_nation")
    cur = current_lines(t.src_lineitem, ["l_suppkey", "l_shipdate", "l_extendedprice",
                                         "l_discount"])
    cur = cur.where((F.col("l_shipdate") >= F.lit(D(1995, 1, 1)))
                    & (F.col("l_shipdate") <= F.lit(D(1996, 12, 31))))
    lines = cur.join(order_side, cur.l_orderkey == order_side.o_orderkey, "inner")
    # A few rows per supplier, not the lines, meet the suppliers.
    partial = lines.groupBy("l_suppkey", "cust_nation", F.year("l_shipdate").alias("l_year")).agg(
        F.sum(discounted_price()).alias("rev"))
    joined = (partial.join(supp, partial.l_suppkey == supp.s_suppkey, "inner")
              .where(F.col("supp_nation") != F.col("cust_nation")))
    return joined.groupBy("supp_nation", "cust_nation", "l_year").agg(
        F.sum("rev").cast(REVENUE).alias("revenue"))


VOLUME_SHIPPING_BETWEEN_NATIONS_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT n1.n_name AS supp_nation, n2.n_name AS cust_nation,
       CAST(year(l.l_shipdate) AS INTEGER) AS l_year,
       CAST(sum(l.l_extendedprice * (1 - l.l_discount)) AS DECIMAL(38,4)) AS revenue
FROM src_supplier s, current_lines l, src_orders o, src_customer c, nation n1, nation n2
WHERE s.s_suppkey = l.l_suppkey AND o.o_orderkey = l.l_orderkey AND c.c_custkey = o.o_custkey
  AND s.s_nationkey = n1.n_nationkey AND c.c_nationkey = n2.n_nationkey
  AND ((n1.n_name = 'NATION_6' AND n2.n_name = 'NATION_7')
    OR (n1.n_name = 'NATION_7' AND n2.n_name = 'NATION_6'))
  AND l.l_shipdate BETWEEN DATE '1995-01-01' AND DATE '1996-12-31'
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- national market share
def national_market_share(spark: SparkSession, root: str) -> DataFrame:
    """NATION_6's yearly share of America's ECONOMY ANODIZED STEEL revenue, 1995-1996."""
    t = Tables(spark, root)
    america = _nations_in_region(t, "AMERICA").select("n_nationkey")
    parts = t.src_part.where(F.col("p_type") == "ECONOMY ANODIZED STEEL").select("p_partkey")
    cust = t.src_customer.select("c_custkey", "c_nationkey")
    cust = cust.join(america, cust.c_nationkey == america.n_nationkey, "left_semi")
    orders = (t.src_orders.where((F.col("o_orderdate") >= F.lit(D(1995, 1, 1)))
                                 & (F.col("o_orderdate") <= F.lit(D(1996, 12, 31))))
              .select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("o_year")))
    orders = orders.join(cust, orders.o_custkey == cust.c_custkey, "left_semi")
    nation = F.broadcast(t.nation.select("n_nationkey", "n_name"))
    supp = t.src_supplier.join(nation, t.src_supplier.s_nationkey == nation.n_nationkey,
                               "inner").select("s_suppkey", "n_name")
    cur = current_lines(t.src_lineitem, ["l_partkey", "l_suppkey", "l_extendedprice",
                                         "l_discount"])
    lines = cur.join(parts, cur.l_partkey == parts.p_partkey, "left_semi")
    partial = (lines.join(orders, lines.l_orderkey == orders.o_orderkey, "inner")
               .groupBy("l_suppkey", "o_year").agg(F.sum(discounted_price()).alias("volume")))
    joined = partial.join(supp, partial.l_suppkey == supp.s_suppkey, "inner")
    sums = joined.groupBy("o_year").agg(
        F.sum(F.when(F.col("n_name") == "NATION_6", F.col("volume")).otherwise(F.lit(0)))
        .alias("nation_volume"),
        F.sum("volume").alias("total_volume"))
    share = F.when(F.col("total_volume") != 0,
                   F.col("nation_volume").cast("double") / F.col("total_volume").cast("double"))
    return sums.select("o_year", share.alias("mkt_share"))


NATIONAL_MARKET_SHARE_SQL = f"""
WITH {CURRENT_LINES_SQL},
all_nations AS (
  SELECT CAST(year(o.o_orderdate) AS INTEGER) AS o_year,
         l.l_extendedprice * (1 - l.l_discount) AS volume, n2.n_name AS nation
  FROM src_part p, src_supplier s, current_lines l, src_orders o, src_customer c,
       nation n1, nation n2, region r
  WHERE p.p_partkey = l.l_partkey AND s.s_suppkey = l.l_suppkey AND l.l_orderkey = o.o_orderkey
    AND o.o_custkey = c.c_custkey AND c.c_nationkey = n1.n_nationkey
    AND n1.n_regionkey = r.r_regionkey AND r.r_name = 'AMERICA'
    AND s.s_nationkey = n2.n_nationkey
    AND o.o_orderdate BETWEEN DATE '1995-01-01' AND DATE '1996-12-31'
    AND p.p_type = 'ECONOMY ANODIZED STEEL')
SELECT o_year,
       CASE WHEN sum(volume) <> 0 THEN
         CAST(sum(CASE WHEN nation = 'NATION_6' THEN volume ELSE 0 END) AS DOUBLE)
         / CAST(sum(volume) AS DOUBLE) END AS mkt_share
FROM all_nations
GROUP BY o_year
"""


# ---------------------------------------------------------------- product type profit
def product_type_profit(spark: SparkSession, root: str) -> DataFrame:
    """Profit per supplier nation and order year on parts whose name contains 'green'."""
    t = Tables(spark, root)
    parts = t.src_part.where(F.col("p_name").contains("green")).select("p_partkey")
    cur = current_lines(t.src_lineitem, ["l_partkey", "l_suppkey", "l_quantity",
                                         "l_extendedprice", "l_discount"])
    lines = cur.join(parts, cur.l_partkey == parts.p_partkey, "left_semi")
    off = offers(t.src_partsupp, ["ps_supplycost"])
    nation = F.broadcast(t.nation.select("n_nationkey", "n_name"))
    supp = t.src_supplier.join(nation, t.src_supplier.s_nationkey == nation.n_nationkey,
                               "inner").select("s_suppkey", F.col("n_name").alias("nation"))
    orders = t.src_orders.select("o_orderkey", F.year("o_orderdate").alias("o_year"))
    joined = (lines.join(off, (lines.l_partkey == off.ps_partkey)
                         & (lines.l_suppkey == off.ps_suppkey), "inner")
              .join(orders, lines.l_orderkey == orders.o_orderkey, "inner"))
    amount = discounted_price() - F.col("ps_supplycost") * F.col("l_quantity")
    partial = joined.groupBy("l_suppkey", "o_year").agg(F.sum(amount).alias("profit"))
    return (partial.join(supp, partial.l_suppkey == supp.s_suppkey, "inner")
            .groupBy("nation", "o_year")
            .agg(F.sum("profit").cast(REVENUE).alias("sum_profit")))


PRODUCT_TYPE_PROFIT_SQL = f"""
WITH {CURRENT_LINES_SQL},
offers AS (SELECT DISTINCT * FROM src_partsupp)
SELECT n.n_name AS nation, CAST(year(o.o_orderdate) AS INTEGER) AS o_year,
       CAST(sum(l.l_extendedprice * (1 - l.l_discount) - ps.ps_supplycost * l.l_quantity)
            AS DECIMAL(38,4)) AS sum_profit
FROM src_part p, src_supplier s, current_lines l, offers ps, src_orders o, nation n
WHERE s.s_suppkey = l.l_suppkey AND ps.ps_suppkey = l.l_suppkey AND ps.ps_partkey = l.l_partkey
  AND p.p_partkey = l.l_partkey AND o.o_orderkey = l.l_orderkey
  AND s.s_nationkey = n.n_nationkey AND p.p_name LIKE '%green%'
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- returned items
def returned_item_customers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty customers who lost the most revenue to returns on 1993-Q4 orders."""
    t = Tables(spark, root)
    orders = (t.src_orders.where((F.col("o_orderdate") >= F.lit(D(1993, 10, 1)))
                                 & (F.col("o_orderdate") < F.lit(D(1994, 1, 1))))
              .select("o_orderkey", "o_custkey"))
    cur = current_lines(t.src_lineitem, ["l_returnflag", "l_extendedprice", "l_discount"])
    cur = cur.where(F.col("l_returnflag") == "R")
    lines = cur.join(orders, cur.l_orderkey == orders.o_orderkey, "inner")
    per_cust = lines.groupBy("o_custkey").agg(revenue_sum().alias("revenue"))
    nation = F.broadcast(t.nation.select("n_nationkey", "n_name"))
    cust = t.src_customer.join(nation, t.src_customer.c_nationkey == nation.n_nationkey, "inner")
    joined = per_cust.join(cust, per_cust.o_custkey == cust.c_custkey, "inner")
    return (joined.select("c_custkey", "c_name", "revenue", "c_acctbal", "n_name", "c_address",
                          "c_phone", "c_comment")
            .orderBy(F.col("revenue").desc_nulls_last(), "c_custkey").limit(20))


RETURNED_ITEM_CUSTOMERS_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT c.c_custkey, c.c_name,
       CAST(sum(l.l_extendedprice * (1 - l.l_discount)) AS DECIMAL(38,4)) AS revenue,
       c.c_acctbal, n.n_name, c.c_address, c.c_phone, c.c_comment
FROM src_customer c, src_orders o, current_lines l, nation n
WHERE c.c_custkey = o.o_custkey AND l.l_orderkey = o.o_orderkey
  AND o.o_orderdate >= DATE '1993-10-01' AND o.o_orderdate < DATE '1994-01-01'
  AND l.l_returnflag = 'R' AND c.c_nationkey = n.n_nationkey
GROUP BY c.c_custkey, c.c_name, c.c_acctbal, c.c_phone, n.n_name, c.c_address, c.c_comment
ORDER BY revenue DESC NULLS LAST, c.c_custkey
LIMIT 20
"""


# ---------------------------------------------------------------- important stock
def important_stock_parts(spark: SparkSession, root: str) -> DataFrame:
    """Parts whose NATION_7 stock value exceeds 0.0001 of the nation's total stock value."""
    t = Tables(spark, root)
    n7 = _nation_named(t, "NATION_7")
    supp = t.src_supplier.join(n7, t.src_supplier.s_nationkey == n7.n_nationkey,
                               "left_semi").select("s_suppkey")
    off = offers(t.src_partsupp, ["ps_availqty", "ps_supplycost"])
    off = off.join(supp, off.ps_suppkey == supp.s_suppkey, "left_semi")
    per_part = off.groupBy("ps_partkey").agg(
        F.sum(F.col("ps_supplycost") * F.col("ps_availqty")).alias("value"))
    total = per_part.agg(F.sum("value")).scalar()
    return (per_part.where(F.col("value") > total * F.lit(0.0001).cast("decimal(5,4)"))
            .select("ps_partkey", F.col("value").cast("decimal(38,2)").alias("value")))


IMPORTANT_STOCK_PARTS_SQL = """
WITH offers AS (SELECT DISTINCT * FROM src_partsupp),
n7 AS (SELECT ps.ps_partkey, ps.ps_supplycost * ps.ps_availqty AS value
       FROM offers ps, src_supplier s, nation n
       WHERE ps.ps_suppkey = s.s_suppkey AND s.s_nationkey = n.n_nationkey
         AND n.n_name = 'NATION_7')
SELECT ps_partkey, CAST(sum(value) AS DECIMAL(38,2)) AS value
FROM n7
GROUP BY ps_partkey
HAVING sum(value) > (SELECT sum(value) * 0.0001 FROM n7)
"""


# ---------------------------------------------------------------- shipping modes
def shipping_modes_priority(spark: SparkSession, root: str) -> DataFrame:
    """Lines received late in 1994 by MAIL or SHIP, by high and low order priority."""
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_shipmode", "l_commitdate", "l_receiptdate",
                                         "l_shipdate"])
    cur = cur.where(F.col("l_shipmode").isin("MAIL", "SHIP")
                    & (F.col("l_commitdate") < F.col("l_receiptdate"))
                    & (F.col("l_shipdate") < F.col("l_commitdate"))
                    & (F.col("l_receiptdate") >= F.lit(D(1994, 1, 1)))
                    & (F.col("l_receiptdate") < F.lit(D(1995, 1, 1))))
    orders = t.src_orders.select("o_orderkey", "o_orderpriority")
    joined = cur.join(orders, cur.l_orderkey == orders.o_orderkey, "inner")
    high = F.coalesce(F.col("o_orderpriority").isin("1-URGENT", "2-HIGH"), F.lit(False))
    return joined.groupBy("l_shipmode").agg(
        F.count(F.when(high, 1)).alias("high_line_count"),
        F.count(F.when(~high, 1)).alias("low_line_count"))


SHIPPING_MODES_PRIORITY_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT l.l_shipmode,
       count(*) FILTER (WHERE o.o_orderpriority IN ('1-URGENT', '2-HIGH')) AS high_line_count,
       count(*) FILTER (WHERE o.o_orderpriority IS NULL
                           OR o.o_orderpriority NOT IN ('1-URGENT', '2-HIGH')) AS low_line_count
FROM src_orders o, current_lines l
WHERE o.o_orderkey = l.l_orderkey AND l.l_shipmode IN ('MAIL', 'SHIP')
  AND l.l_commitdate < l.l_receiptdate AND l.l_shipdate < l.l_commitdate
  AND l.l_receiptdate >= DATE '1994-01-01' AND l.l_receiptdate < DATE '1995-01-01'
GROUP BY l.l_shipmode
"""


# ---------------------------------------------------------------- customer distribution
def customer_order_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many customers placed each number of orders, ignoring special-request orders."""
    t = Tables(spark, root)
    special = contains_in_order(F.col("o_comment"), "special", "requests")
    orders = t.src_orders.where(~F.coalesce(special, F.lit(False))).select("o_custkey")
    per_cust = orders.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n"))
    cust = t.src_customer.select("c_custkey")
    counts = cust.join(per_cust, cust.c_custkey == per_cust.o_custkey, "left").select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("c_count"))
    return counts.groupBy("c_count").agg(F.count(F.lit(1)).alias("custdist"))


CUSTOMER_ORDER_DISTRIBUTION_SQL = """
SELECT c_count, count(*) AS custdist
FROM (SELECT c.c_custkey, count(o.o_orderkey) AS c_count
      FROM src_customer c LEFT OUTER JOIN src_orders o
        ON c.c_custkey = o.o_custkey
       AND NOT coalesce(o.o_comment LIKE '%special%requests%', false)
      GROUP BY c.c_custkey) AS c_orders
GROUP BY c_count
"""


# ---------------------------------------------------------------- promotion effect
def promotion_effect(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of September 1995 shipped revenue that came from PROMO parts."""
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_partkey", "l_shipdate", "l_extendedprice",
                                         "l_discount"])
    cur = cur.where((F.col("l_shipdate") >= F.lit(D(1995, 9, 1)))
                    & (F.col("l_shipdate") < F.lit(D(1995, 10, 1))))
    parts = t.src_part.select("p_partkey", "p_type")
    joined = cur.join(parts, cur.l_partkey == parts.p_partkey, "inner")
    rev = discounted_price()
    sums = joined.agg(
        F.sum(F.when(F.col("p_type").startswith("PROMO"), rev).otherwise(F.lit(0))).alias("promo"),
        F.sum(rev).alias("total"))
    return sums.select(F.when(F.col("total") != 0, F.lit(100.0) * F.col("promo").cast("double")
                              / F.col("total").cast("double")).alias("promo_revenue"))


PROMOTION_EFFECT_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT CASE WHEN sum(l.l_extendedprice * (1 - l.l_discount)) <> 0 THEN
         100.0 * CAST(sum(CASE WHEN p.p_type LIKE 'PROMO%'
                               THEN l.l_extendedprice * (1 - l.l_discount) ELSE 0 END) AS DOUBLE)
         / CAST(sum(l.l_extendedprice * (1 - l.l_discount)) AS DOUBLE) END AS promo_revenue
FROM current_lines l, src_part p
WHERE l.l_partkey = p.p_partkey
  AND l.l_shipdate >= DATE '1995-09-01' AND l.l_shipdate < DATE '1995-10-01'
"""


# ---------------------------------------------------------------- top supplier
def top_supplier_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The suppliers with the highest 1996-Q1 shipped revenue, ties kept."""
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_suppkey", "l_shipdate", "l_extendedprice",
                                         "l_discount"])
    cur = cur.where((F.col("l_shipdate") >= F.lit(D(1996, 1, 1)))
                    & (F.col("l_shipdate") < F.lit(D(1996, 4, 1)))
                    & F.col("l_suppkey").isNotNull())
    revenue = cur.groupBy("l_suppkey").agg(revenue_sum().alias("total_revenue"))
    best = revenue.agg(F.max("total_revenue")).scalar()
    top = revenue.where(F.col("total_revenue") == best)
    supp = t.src_supplier.select("s_suppkey", "s_name", "s_address", "s_phone")
    return top.join(supp, top.l_suppkey == supp.s_suppkey, "inner").select(
        "s_suppkey", "s_name", "s_address", "s_phone", "total_revenue")


TOP_SUPPLIER_REVENUE_SQL = f"""
WITH {CURRENT_LINES_SQL},
revenue AS (
  SELECT l_suppkey AS supplier_no,
         CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS total_revenue
  FROM current_lines
  WHERE l_shipdate >= DATE '1996-01-01' AND l_shipdate < DATE '1996-04-01'
    AND l_suppkey IS NOT NULL
  GROUP BY l_suppkey)
SELECT s.s_suppkey, s.s_name, s.s_address, s.s_phone, r.total_revenue
FROM src_supplier s, revenue r
WHERE s.s_suppkey = r.supplier_no
  AND r.total_revenue = (SELECT max(total_revenue) FROM revenue)
"""


# ---------------------------------------------------------------- parts/supplier relationship
PART_SIZES = (49, 14, 23, 45, 19, 3, 36, 9)


def parts_supplier_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Distinct suppliers per brand, type and size, excluding suppliers with complaints."""
    t = Tables(spark, root)
    parts = t.src_part.where((F.col("p_brand") != "Brand#45")
                             & ~F.col("p_type").startswith("MEDIUM POLISHED")
                             & F.col("p_size").isin(*PART_SIZES)).select(
        "p_partkey", "p_brand", "p_type", "p_size")
    complaints = t.src_supplier.where(
        F.coalesce(contains_in_order(F.col("s_comment"), "Customer", "Complaints"),
                   F.lit(False))).select("s_suppkey")
    off = offers(t.src_partsupp)
    off = off.join(complaints, off.ps_suppkey == complaints.s_suppkey, "left_anti")
    joined = off.join(parts, off.ps_partkey == parts.p_partkey, "inner")
    pairs = joined.select("p_brand", "p_type", "p_size", "ps_suppkey").distinct()
    return pairs.groupBy("p_brand", "p_type", "p_size").agg(
        F.count("ps_suppkey").alias("supplier_cnt"))


PARTS_SUPPLIER_RELATIONSHIP_SQL = """
WITH offers AS (SELECT DISTINCT * FROM src_partsupp)
SELECT p.p_brand, p.p_type, p.p_size, count(DISTINCT ps.ps_suppkey) AS supplier_cnt
FROM offers ps, src_part p
WHERE p.p_partkey = ps.ps_partkey AND p.p_brand <> 'Brand#45'
  AND p.p_type NOT LIKE 'MEDIUM POLISHED%' AND p.p_size IN (49, 14, 23, 45, 19, 3, 36, 9)
  AND ps.ps_suppkey NOT IN (SELECT s_suppkey FROM src_supplier
                            WHERE s_comment LIKE '%Customer%Complaints%')
GROUP BY p.p_brand, p.p_type, p.p_size
"""


# ---------------------------------------------------------------- small quantity orders
def small_quantity_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue lost if Brand#23 MED BOX lines under 20% of the part's mean quantity went."""
    t = Tables(spark, root)
    parts = t.src_part.where((F.col("p_brand") == "Brand#23")
                             & (F.col("p_container") == "MED BOX")).select("p_partkey")
    cur = current_lines(t.src_lineitem, ["l_partkey", "l_quantity", "l_extendedprice"])
    lines = cur.join(parts, cur.l_partkey == parts.p_partkey, "left_semi")
    stats = lines.groupBy(F.col("l_partkey").alias("s_partkey")).agg(
        F.sum("l_quantity").alias("q_sum"), F.count("l_quantity").alias("q_n"))
    joined = lines.join(stats, lines.l_partkey == stats.s_partkey, "inner")
    small = joined.where(F.col("l_quantity") * F.col("q_n") * 5 < F.col("q_sum"))
    return small.agg((F.sum("l_extendedprice").cast("double") / F.lit(7.0)).alias("avg_yearly"))


SMALL_QUANTITY_ORDER_REVENUE_SQL = f"""
WITH {CURRENT_LINES_SQL},
lines AS (SELECT l.* FROM current_lines l, src_part p
          WHERE p.p_partkey = l.l_partkey AND p.p_brand = 'Brand#23' AND p.p_container = 'MED BOX'),
stats AS (SELECT l_partkey, sum(l_quantity) AS q_sum, count(l_quantity) AS q_n
          FROM lines GROUP BY l_partkey)
SELECT CAST(sum(l.l_extendedprice) AS DOUBLE) / 7.0 AS avg_yearly
FROM lines l JOIN stats s ON l.l_partkey = s.l_partkey
WHERE l.l_quantity * s.q_n * 5 < s.q_sum
"""


# ---------------------------------------------------------------- large volume customers
def large_volume_customers(spark: SparkSession, root: str) -> DataFrame:
    """The 100 orders whose current lines total more than 300 units, with their customers."""
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_quantity"])
    big = (cur.groupBy("l_orderkey").agg(F.sum("l_quantity").alias("sum_qty"))
           .where(F.col("sum_qty") > 300))
    orders = t.src_orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    cust = t.src_customer.select("c_custkey", "c_name")
    joined = (big.join(orders, big.l_orderkey == orders.o_orderkey, "inner")
              .join(cust, orders.o_custkey == cust.c_custkey, "inner"))
    return (joined.select("c_name", "c_custkey", "o_orderkey", "o_orderdate", "o_totalprice",
                          F.col("sum_qty").cast("decimal(38,2)").alias("sum_qty"))
            .orderBy(F.col("o_totalprice").desc_nulls_last(), "o_orderdate", "o_orderkey")
            .limit(100))


LARGE_VOLUME_CUSTOMERS_SQL = f"""
WITH {CURRENT_LINES_SQL},
big AS (SELECT l_orderkey, sum(l_quantity) AS sum_qty FROM current_lines
        GROUP BY l_orderkey HAVING sum(l_quantity) > 300)
SELECT c.c_name, c.c_custkey, o.o_orderkey, o.o_orderdate, o.o_totalprice,
       CAST(b.sum_qty AS DECIMAL(38,2)) AS sum_qty
FROM big b JOIN src_orders o ON b.l_orderkey = o.o_orderkey
JOIN src_customer c ON o.o_custkey = c.c_custkey
ORDER BY o.o_totalprice DESC NULLS LAST, o.o_orderdate, o.o_orderkey
LIMIT 100
"""


# ---------------------------------------------------------------- discounted revenue rules
# Brand, containers, quantity range and size range of the three delivery rules.
DELIVERY_RULES = (
    ("Brand#12", ("SM CASE", "SM BOX", "SM PACK", "SM PKG"), 1, 11, 5),
    ("Brand#23", ("MED BAG", "MED BOX", "MED PKG", "MED PACK"), 10, 20, 10),
    ("Brand#34", ("LG CASE", "LG BOX", "LG PACK", "LG PKG"), 20, 30, 15),
)


def discounted_revenue_rules(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of air, in-person deliveries matching one of three part rules."""
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_partkey", "l_quantity", "l_extendedprice",
                                         "l_discount", "l_shipmode", "l_shipinstruct"])
    cur = cur.where(F.col("l_shipmode").isin("AIR", "REG AIR")
                    & (F.col("l_shipinstruct") == "DELIVER IN PERSON"))
    brands = [r[0] for r in DELIVERY_RULES]
    parts = t.src_part.where(F.col("p_brand").isin(*brands)).select(
        "p_partkey", "p_brand", "p_container", "p_size")
    joined = cur.join(parts, cur.l_partkey == parts.p_partkey, "inner")
    rule = F.lit(False)
    for brand, containers, q_lo, q_hi, size_hi in DELIVERY_RULES:
        rule = rule | ((F.col("p_brand") == brand) & F.col("p_container").isin(*containers)
                       & F.col("l_quantity").between(q_lo, q_hi)
                       & F.col("p_size").between(1, size_hi))
    return joined.where(rule).agg(revenue_sum().alias("revenue"))


DISCOUNTED_REVENUE_RULES_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT CAST(sum(l.l_extendedprice * (1 - l.l_discount)) AS DECIMAL(38,4)) AS revenue
FROM current_lines l, src_part p
WHERE p.p_partkey = l.l_partkey
  AND l.l_shipmode IN ('AIR', 'REG AIR') AND l.l_shipinstruct = 'DELIVER IN PERSON'
  AND ((p.p_brand = 'Brand#12' AND p.p_container IN ('SM CASE', 'SM BOX', 'SM PACK', 'SM PKG')
        AND l.l_quantity BETWEEN 1 AND 11 AND p.p_size BETWEEN 1 AND 5)
    OR (p.p_brand = 'Brand#23' AND p.p_container IN ('MED BAG', 'MED BOX', 'MED PKG', 'MED PACK')
        AND l.l_quantity BETWEEN 10 AND 20 AND p.p_size BETWEEN 1 AND 10)
    OR (p.p_brand = 'Brand#34' AND p.p_container IN ('LG CASE', 'LG BOX', 'LG PACK', 'LG PKG')
        AND l.l_quantity BETWEEN 20 AND 30 AND p.p_size BETWEEN 1 AND 15))
"""


# ---------------------------------------------------------------- potential part promotion
def potential_part_promotion(spark: SparkSession, root: str) -> DataFrame:
    """NATION_3 suppliers holding over half their 1994 shipped quantity of forest parts."""
    t = Tables(spark, root)
    parts = t.src_part.where(F.col("p_name").startswith("forest")).select("p_partkey")
    off = offers(t.src_partsupp, ["ps_availqty"])
    off = off.join(parts, off.ps_partkey == parts.p_partkey, "left_semi")
    cur = current_lines(t.src_lineitem, ["l_partkey", "l_suppkey", "l_shipdate", "l_quantity"])
    shipped = (cur.where((F.col("l_shipdate") >= F.lit(D(1994, 1, 1)))
                         & (F.col("l_shipdate") < F.lit(D(1995, 1, 1))))
               .join(parts, F.col("l_partkey") == F.col("p_partkey"), "left_semi")
               .groupBy("l_partkey", "l_suppkey").agg(F.sum("l_quantity").alias("qty")))
    qualifying = off.join(shipped, (off.ps_partkey == shipped.l_partkey)
                          & (off.ps_suppkey == shipped.l_suppkey), "inner").where(
        F.col("ps_availqty") * 2 > F.col("qty")).select("ps_suppkey")
    n3 = _nation_named(t, "NATION_3")
    supp = t.src_supplier.join(n3, t.src_supplier.s_nationkey == n3.n_nationkey, "left_semi")
    return supp.join(qualifying, supp.s_suppkey == qualifying.ps_suppkey, "left_semi").select(
        "s_suppkey", "s_name", "s_address")


POTENTIAL_PART_PROMOTION_SQL = f"""
WITH {CURRENT_LINES_SQL},
offers AS (SELECT DISTINCT * FROM src_partsupp),
shipped AS (SELECT l_partkey, l_suppkey, sum(l_quantity) AS qty FROM current_lines
            WHERE l_shipdate >= DATE '1994-01-01' AND l_shipdate < DATE '1995-01-01'
            GROUP BY l_partkey, l_suppkey)
SELECT s.s_suppkey, s.s_name, s.s_address
FROM src_supplier s, nation n
WHERE s.s_nationkey = n.n_nationkey AND n.n_name = 'NATION_3'
  AND s.s_suppkey IN (
    SELECT ps.ps_suppkey FROM offers ps JOIN shipped q
      ON ps.ps_partkey = q.l_partkey AND ps.ps_suppkey = q.l_suppkey
    WHERE ps.ps_partkey IN (SELECT p_partkey FROM src_part WHERE p_name LIKE 'forest%')
      AND ps.ps_availqty * 2 > q.qty)
"""


# ---------------------------------------------------------------- suppliers who kept orders waiting
def suppliers_kept_orders_waiting(spark: SparkSession, root: str) -> DataFrame:
    """NATION_20 suppliers who alone were late on multi-supplier F-status orders; top 100.

    Per order, the least and the greatest supplier, of all lines and of the
    late ones, decide it without pairing or listing lines: a late line of
    supplier S counts when its order has two or more suppliers and S is its
    only late one.
    """
    t = Tables(spark, root)
    orders = t.src_orders.where(F.col("o_orderstatus") == "F").select("o_orderkey")
    cur = current_lines(t.src_lineitem, ["l_suppkey", "l_commitdate", "l_receiptdate"])
    cur = cur.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
    late_supplier = F.when(F.col("l_receiptdate") > F.col("l_commitdate"), F.col("l_suppkey"))
    per_order = cur.groupBy("l_orderkey").agg(
        F.min("l_suppkey").alias("least"), F.max("l_suppkey").alias("greatest"),
        F.min(late_supplier).alias("late"), F.max(late_supplier).alias("last_late"),
        F.count(late_supplier).alias("late_lines"))
    waiting = per_order.where((F.col("least") != F.col("greatest")) & (F.col("late") == F.col("last_late")))
    per_supp = waiting.groupBy(F.col("late").alias("l_suppkey")).agg(F.sum("late_lines").alias("numwait"))
    n20 = _nation_named(t, "NATION_20")
    supp = t.src_supplier.join(n20, t.src_supplier.s_nationkey == n20.n_nationkey,
                               "left_semi").select("s_suppkey", "s_name")
    joined = per_supp.join(supp, per_supp.l_suppkey == supp.s_suppkey, "inner")
    return (joined.select("s_name", "s_suppkey", "numwait")
            .orderBy(F.col("numwait").desc(), "s_name", "s_suppkey").limit(100))


SUPPLIERS_KEPT_ORDERS_WAITING_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT s.s_name, s.s_suppkey, count(*) AS numwait
FROM src_supplier s, current_lines l1, src_orders o, nation n
WHERE s.s_suppkey = l1.l_suppkey AND o.o_orderkey = l1.l_orderkey AND o.o_orderstatus = 'F'
  AND l1.l_receiptdate > l1.l_commitdate
  AND EXISTS (SELECT 1 FROM current_lines l2
              WHERE l2.l_orderkey = l1.l_orderkey AND l2.l_suppkey <> l1.l_suppkey)
  AND NOT EXISTS (SELECT 1 FROM current_lines l3
                  WHERE l3.l_orderkey = l1.l_orderkey AND l3.l_suppkey <> l1.l_suppkey
                    AND l3.l_receiptdate > l3.l_commitdate)
  AND s.s_nationkey = n.n_nationkey AND n.n_name = 'NATION_20'
GROUP BY s.s_name, s.s_suppkey
ORDER BY numwait DESC, s.s_name, s.s_suppkey
LIMIT 100
"""


# ---------------------------------------------------------------- global sales opportunity
COUNTRY_CODES = ("13", "31", "23", "29", "30", "18", "17")


def global_sales_opportunity(spark: SparkSession, root: str) -> DataFrame:
    """Customers in seven phone codes with above-average balances and no orders, per code."""
    t = Tables(spark, root)
    cust = (t.src_customer.select("c_custkey", "c_acctbal",
                                  F.substring("c_phone", 1, 2).alias("cntrycode"))
            .where(F.col("cntrycode").isin(*COUNTRY_CODES)))
    positive = cust.where(F.col("c_acctbal") > 0)
    stats = positive.agg(F.struct(F.sum("c_acctbal").alias("total"),
                                  F.count("c_acctbal").alias("n"))).scalar()
    above = cust.where(F.col("c_acctbal") * stats.getField("n") > stats.getField("total"))
    orders = t.src_orders.select("o_custkey")
    idle = above.join(orders, above.c_custkey == orders.o_custkey, "left_anti")
    return idle.groupBy("cntrycode").agg(
        F.count(F.lit(1)).alias("numcust"),
        F.sum("c_acctbal").cast("decimal(38,2)").alias("totacctbal"))


GLOBAL_SALES_OPPORTUNITY_SQL = """
WITH cust AS (SELECT c_custkey, c_acctbal, substring(c_phone, 1, 2) AS cntrycode
              FROM src_customer
              WHERE substring(c_phone, 1, 2) IN ('13', '31', '23', '29', '30', '18', '17')),
pos AS (SELECT sum(c_acctbal) AS total, count(c_acctbal) AS n FROM cust WHERE c_acctbal > 0)
SELECT cntrycode, count(*) AS numcust, CAST(sum(c_acctbal) AS DECIMAL(38,2)) AS totacctbal
FROM cust, pos
WHERE cust.c_acctbal * pos.n > pos.total
  AND NOT EXISTS (SELECT 1 FROM src_orders o WHERE o.o_custkey = cust.c_custkey)
GROUP BY cntrycode
"""


# ---------------------------------------------------------------- minimum cost supplier
def minimum_cost_supplier(spark: SparkSession, root: str) -> DataFrame:
    """European suppliers offering size-15 brass parts at the region's minimum cost; top 100."""
    t = Tables(spark, root)
    europe = _nations_in_region(t, "EUROPE").select("n_nationkey", "n_name")
    supp = t.src_supplier.join(europe, t.src_supplier.s_nationkey == europe.n_nationkey, "inner")
    parts = t.src_part.where((F.col("p_size") == 15) & F.col("p_type").endswith("BRASS")).select(
        "p_partkey", "p_mfgr")
    off = offers(t.src_partsupp, ["ps_supplycost"])
    euro = (off.join(parts, off.ps_partkey == parts.p_partkey, "inner")
            .join(supp.select("s_suppkey"), off.ps_suppkey == F.col("s_suppkey"), "left_semi"))
    lowest = euro.groupBy(F.col("ps_partkey").alias("m_partkey")).agg(
        F.min("ps_supplycost").alias("min_cost"))
    best = euro.join(lowest, (euro.ps_partkey == lowest.m_partkey)
                     & (euro.ps_supplycost == lowest.min_cost), "left_semi")
    joined = best.join(supp, best.ps_suppkey == supp.s_suppkey, "inner")
    return (joined.select("s_acctbal", "s_name", "n_name", "p_partkey", "p_mfgr", "s_address",
                          "s_phone", "s_comment", "s_suppkey")
            .orderBy(F.col("s_acctbal").desc_nulls_last(), "n_name", "s_name", "p_partkey",
                     "s_suppkey")
            .limit(100))


MINIMUM_COST_SUPPLIER_SQL = """
WITH offers AS (SELECT DISTINCT * FROM src_partsupp),
euro AS (SELECT ps.*, s.*, n.n_name
         FROM offers ps, src_supplier s, nation n, region r
         WHERE ps.ps_suppkey = s.s_suppkey AND s.s_nationkey = n.n_nationkey
           AND n.n_regionkey = r.r_regionkey AND r.r_name = 'EUROPE')
SELECT e.s_acctbal, e.s_name, e.n_name, p.p_partkey, p.p_mfgr, e.s_address, e.s_phone,
       e.s_comment, e.s_suppkey
FROM src_part p, euro e
WHERE p.p_partkey = e.ps_partkey AND p.p_size = 15 AND p.p_type LIKE '%BRASS'
  AND e.ps_supplycost = (SELECT min(e2.ps_supplycost) FROM euro e2 WHERE e2.ps_partkey = p.p_partkey)
ORDER BY e.s_acctbal DESC NULLS LAST, e.n_name, e.s_name, p.p_partkey, e.s_suppkey
LIMIT 100
"""
