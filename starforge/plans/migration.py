"""Check a migrated warehouse against the normalized tables it was built from.

Both sides answer the same question, the pricing of shipped lines per
customer nation and supplier, but filter lines differently: the source
asks the catalogue for an offer, the star needs the supplier's nation.
Lines that only one side counts explain every difference in the reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.measures import REVENUE, discounted_price, shipped_by
from starforge.operators import star
from starforge.operators.current import CURRENT_LINES_SQL, current_lines, offers
from starforge.plans.pricing import SHIP_CUTOFF
from starforge.sinks.writers import replace_parquet
from starforge.sources.tables import Tables
from starforge.workspace import work_dir

LINE = ("l_orderkey", "l_linenumber", "n_name", "s_name")


def source_lines(t: Tables, cutoff: dt.date = SHIP_CUTOFF) -> DataFrame:
    """Shipped lines with an offer, named by customer nation and supplier, from the normalized tables."""
    cur = current_lines(t.src_lineitem, ["l_partkey", "l_suppkey", "l_shipdate", "l_extendedprice", "l_discount"])
    nation = F.broadcast(t.nation.select("n_nationkey", "n_name"))
    customers = t.src_customer.join(nation, F.col("c_nationkey") == F.col("n_nationkey")).select("c_custkey", "n_name")
    orders = t.src_orders.join(customers, F.col("o_custkey") == F.col("c_custkey")).select("o_orderkey", "n_name")
    offered = offers(t.src_partsupp)
    lines = cur.where(shipped_by(cutoff)).join(
        offered, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")), "left_semi")
    return (lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
            .join(t.src_supplier.select("s_suppkey", "s_name"), F.col("l_suppkey") == F.col("s_suppkey"))
            .select(*LINE, discounted_price().alias("revenue")))


def publish_star(t: Tables, out: str) -> None:
    """Write the line fact and the dimensions that name its customers and suppliers under ``out``."""
    replace_parquet(star.dim_supplier(t.src_supplier, t.nation), f"{out}/dim_supplier")
    replace_parquet(star.dim_customer(t.src_customer, t.nation), f"{out}/dim_customer")
    replace_parquet(star.fact_lineitem(t.src_lineitem, t.src_orders), f"{out}/fact_lineitem")


def warehouse_lines(warehouse: Tables, cutoff: dt.date = SHIP_CUTOFF) -> DataFrame:
    """Shipped lines named by customer nation and supplier, from the published star."""
    customers = warehouse.dim_customer.select("customer_key", "n_name")
    suppliers = warehouse.dim_supplier.select("supplier_key", "s_name")
    return (warehouse.fact_lineitem.where(shipped_by(cutoff, "ship_date"))
            .withColumnRenamed("lineitem_id", "l_orderkey")
            .join(customers, "customer_key").join(suppliers, "supplier_key")
            .select(*LINE, discounted_price().alias("revenue")))


def compare_lines(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Groups with a line that only one side counts: lines on both sides or one, and each side's revenue.

    Both sides are stacked and grouped by line, which moves them once; a
    null name is a group of its own.
    """
    sides = source.withColumn("side", F.lit("source")).unionByName(warehouse.withColumn("side", F.lit("warehouse")))

    def on(side: str, value: Column | int) -> Column:
        return F.when(F.col("side") == side, value)

    lines = sides.groupBy(*LINE).agg(
        F.count(on("source", 1)).alias("in_source"), F.count(on("warehouse", 1)).alias("in_warehouse"),
        F.sum(on("source", F.col("revenue"))).alias("source_revenue"),
        F.sum(on("warehouse", F.col("revenue"))).alias("warehouse_revenue"))
    in_source, in_warehouse = F.col("in_source") > 0, F.col("in_warehouse") > 0
    groups = lines.groupBy("n_name", "s_name").agg(
        F.count_if(in_source & in_warehouse).alias("both_lines"),
        F.count_if(in_source & ~in_warehouse).alias("source_only"),
        F.count_if(~in_source & in_warehouse).alias("warehouse_only"),
        F.sum("source_revenue").cast(REVENUE).alias("source_revenue"),
        F.sum("warehouse_revenue").cast(REVENUE).alias("warehouse_revenue"))
    return groups.where((F.col("source_only") > 0) | (F.col("warehouse_only") > 0))


def compare_source_and_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star and show every customer nation and supplier whose lines differ from the source's."""
    tables, out = Tables(spark, root), work_dir(spark, "migration")
    publish_star(tables, out)
    return compare_lines(source_lines(tables), warehouse_lines(Tables(spark, out)))


COMPARE_SOURCE_AND_WAREHOUSE_SQL = f"""
WITH {CURRENT_LINES_SQL},
base AS (
  SELECT cn.n_name, s.s_name, l.l_extendedprice * (1 - l.l_discount) AS revenue,
         EXISTS (SELECT 1 FROM src_partsupp p
                 WHERE p.ps_partkey = l.l_partkey AND p.ps_suppkey = l.l_suppkey) AS offered,
         EXISTS (SELECT 1 FROM nation sn WHERE sn.n_nationkey = s.s_nationkey) AS placed
  FROM current_lines l
  JOIN src_orders o ON l.l_orderkey = o.o_orderkey
  JOIN src_customer c ON o.o_custkey = c.c_custkey
  JOIN nation cn ON c.c_nationkey = cn.n_nationkey
  JOIN src_supplier s ON l.l_suppkey = s.s_suppkey
  WHERE l.l_shipdate <= DATE '1998-09-02')
SELECT n_name, s_name,
       count(*) FILTER (WHERE offered AND placed) AS both_lines,
       count(*) FILTER (WHERE offered AND NOT placed) AS source_only,
       count(*) FILTER (WHERE placed AND NOT offered) AS warehouse_only,
       CAST(sum(revenue) FILTER (WHERE offered) AS DECIMAL(38,4)) AS source_revenue,
       CAST(sum(revenue) FILTER (WHERE placed) AS DECIMAL(38,4)) AS warehouse_revenue
FROM base GROUP BY n_name, s_name
HAVING count(*) FILTER (WHERE offered <> placed) > 0
"""
