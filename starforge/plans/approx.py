"""Approximate aggregates with bounded memory per group.

* Distinct customers per supplier: HyperLogLog++ (``approx_count_distinct``)
  at 2% relative standard deviation, a fixed few kilobytes per supplier,
  merged across tasks like any partial aggregate.
* Heavy suppliers: Spark's frequent-items pass keeps at most ``2/support``
  counters per task and returns a candidate superset of the suppliers
  above the support; only those candidates are then counted exactly, in
  the same single pass that counts all lines.
* Price quantiles per nation: ``percentile_approx`` keeps a mergeable
  quantile summary per group with rank error ``1/accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.current import CURRENT_LINES_SQL, current_lines
from starforge.sources.tables import Tables
from starforge.workspace import checkpoint_root

DISTINCT_RSD = 0.02
HEAVY_SUPPORT = 0.01
QUANTILE_ACCURACY = 1000


def approx_distinct_customers_per_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct customers served by each supplier."""
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_suppkey"]).where(F.col("l_suppkey").isNotNull())
    orders = t.src_orders.select("o_orderkey", "o_custkey").where(F.col("o_custkey").isNotNull())
    joined = cur.join(orders, cur.l_orderkey == orders.o_orderkey, "inner")
    return joined.groupBy("l_suppkey").agg(
        F.approx_count_distinct("o_custkey", DISTINCT_RSD).cast("bigint").alias("approx_customers"))


APPROX_DISTINCT_CUSTOMERS_EXACT_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT l.l_suppkey, count(DISTINCT o.o_custkey) AS customers
FROM current_lines l JOIN src_orders o ON l.l_orderkey = o.o_orderkey
WHERE l.l_suppkey IS NOT NULL AND o.o_custkey IS NOT NULL
GROUP BY l.l_suppkey
"""


def heavy_hitters(values: DataFrame, col: str, support: float) -> DataFrame:
    """Values of ``col`` holding at least ``support`` of the non-null rows, with their counts.

    Returns ``col`` and ``est`` (the exact count of each reported value).
    The candidate list has at most ``2/support`` entries, so it is the
    only thing that reaches the Spark driver.
    """
    vals = values.select(col).where(F.col(col).isNotNull())
    # Candidates at half the support: the frequent-items summary then keeps every
    # value at the support with room to spare, and exact counts decide.
    cands = vals.stat.freqItems([col], support / 2).first()[0]
    cands = [c for c in cands if c is not None]
    bucket = F.when(F.col(col).isin(cands), F.col(col)) if cands else F.lit(None)
    counts = vals.groupBy(bucket.alias("_cand")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return (counts.where(F.col("_cand").isNotNull() & (F.col("n") >= F.lit(support) * total))
            .select(F.col("_cand").cast(values.schema[col].dataType).alias(col),
                    F.col("n").cast("bigint").alias("est")))


def approx_heavy_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers carrying at least 1% of all current lines, with their line counts."""
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_suppkey"]).select("l_suppkey")
    checkpoint_root(spark)
    cur = cur.checkpoint(eager=True)
    hh = heavy_hitters(cur, "l_suppkey", HEAVY_SUPPORT)
    return hh.select("l_suppkey", F.col("est").alias("est_lines"))


HEAVY_SUPPLIER_COUNTS_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT l_suppkey, count(*) AS lines, sum(count(*)) OVER () AS total
FROM current_lines WHERE l_suppkey IS NOT NULL
GROUP BY l_suppkey
"""


def approx_price_quantiles_by_nation(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of line price per supplier nation."""
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_suppkey", "l_extendedprice"]).where(
        F.col("l_extendedprice").isNotNull())
    nation = F.broadcast(t.nation.select("n_nationkey", "n_name"))
    supp = t.src_supplier.select("s_suppkey", "s_nationkey")
    joined = (cur.join(supp, cur.l_suppkey == supp.s_suppkey, "inner")
              .join(nation, F.col("s_nationkey") == nation.n_nationkey, "inner"))
    q = F.percentile_approx("l_extendedprice", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = joined.groupBy("n_name").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select("n_name", "lines",
                      F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
                      F.col("_q")[1].cast("decimal(10,2)").alias("p90"))


NATION_PRICES_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT n.n_name, l.l_extendedprice
FROM current_lines l JOIN src_supplier s ON l.l_suppkey = s.s_suppkey
JOIN nation n ON s.s_nationkey = n.n_nationkey
WHERE l.l_extendedprice IS NOT NULL
"""
