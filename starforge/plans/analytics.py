"""Revenue analytics over the star: calendar rollups, rankings and per-entity summaries.

Lines are aggregated to the narrowest key the report needs (supplier and
day, customer nation, supplier, customer) before any dimension join, so
the joins and rankings work on tables sized by the dimensions, not by the
lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.measures import REVENUE, discounted_price
from starforge.operators.current import CURRENT_LINES_SQL, LINE_KEY, current_lines
from starforge.operators.star import dim_date, dim_supplier, star_lines
from starforge.sources.tables import Tables

STAR_ROWS_SQL = f"""{CURRENT_LINES_SQL},
star AS (
  SELECT l.*, o.o_custkey, s.s_name, sn.n_name AS supplier_nation, cn.n_name AS customer_nation,
         cn.n_regionkey AS customer_regionkey
  FROM current_lines l
  JOIN src_orders o ON l.l_orderkey = o.o_orderkey
  JOIN src_supplier s ON l.l_suppkey = s.s_suppkey
  JOIN nation sn ON s.s_nationkey = sn.n_nationkey
  JOIN src_customer c ON o.o_custkey = c.c_custkey
  JOIN nation cn ON c.c_nationkey = cn.n_nationkey)"""


def quarterly_revenue_by_supplier_nation(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and lines per supplier nation, ship year and quarter, via the calendar."""
    t = Tables(spark, root)
    lines = star_lines(t, ["l_shipdate", "l_extendedprice", "l_discount"], with_supplier=False).where(
        F.col("l_shipdate").isNotNull())
    per_day = lines.groupBy("l_suppkey", "l_shipdate").agg(
        F.sum(discounted_price()).alias("rev"), F.count(F.lit(1)).alias("n"))
    calendar = dim_date(t.src_lineitem, "l_shipdate").select("full_date", "year", "quarter")
    ds = dim_supplier(t.src_supplier, t.nation).select("supplier_key", "n_name")
    joined = (per_day.join(calendar, per_day.l_shipdate == calendar.full_date, "inner")
              .join(ds, per_day.l_suppkey == ds.supplier_key, "inner"))
    return joined.groupBy(F.col("n_name").alias("supplier_nation"), "year", "quarter").agg(
        F.sum("rev").cast(REVENUE).alias("revenue"), F.sum("n").cast("bigint").alias("lines"))


QUARTERLY_REVENUE_BY_SUPPLIER_NATION_SQL = f"""
WITH {STAR_ROWS_SQL}
SELECT supplier_nation, CAST(year(l_shipdate) AS INTEGER) AS year,
       CAST(quarter(l_shipdate) AS INTEGER) AS quarter,
       CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS revenue,
       count(*) AS lines
FROM star WHERE l_shipdate IS NOT NULL
GROUP BY 1, 2, 3
"""


def revenue_rollup_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Customer-side revenue rolled up from nation to region to the grand total."""
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_suppkey", "l_extendedprice", "l_discount"])
    supp = dim_supplier(t.src_supplier, t.nation).select("supplier_key")
    nation = F.broadcast(t.nation.select("n_nationkey", "n_name", "n_regionkey"))
    region = F.broadcast(t.region.select("r_regionkey", "r_name"))
    cust = t.src_customer.select("c_custkey", "c_nationkey")
    orders = t.src_orders.select("o_orderkey", "o_custkey")
    order_nation = (orders.join(cust, orders.o_custkey == cust.c_custkey, "inner")
                    .join(nation.select("n_nationkey"),
                          F.col("c_nationkey") == F.col("n_nationkey"), "left_semi")
                    .select("o_orderkey", "c_nationkey"))
    lines = cur.join(order_nation, cur.l_orderkey == order_nation.o_orderkey, "inner")
    per_supplier = lines.groupBy("l_suppkey", "c_nationkey").agg(
        F.sum(discounted_price()).alias("rev"), F.count(F.lit(1)).alias("n"))
    # Not a semi join, which Spark would push back below the sums. Supplier keys are unique.
    per_supplier = per_supplier.join(supp, per_supplier.l_suppkey == supp.supplier_key, "inner")
    per_nation = per_supplier.groupBy("c_nationkey").agg(F.sum("rev").alias("rev"), F.sum("n").alias("n"))
    named = (per_nation.join(nation, per_nation.c_nationkey == nation.n_nationkey, "inner")
             .join(region, F.col("n_regionkey") == region.r_regionkey, "left"))
    rolled = named.rollup("r_name", "n_name").agg(
        F.sum("rev").cast(REVENUE).alias("revenue"), F.sum("n").cast("bigint").alias("lines"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "r_name", "n_name", "revenue",
                         "lines")


REVENUE_ROLLUP_BY_REGION_SQL = f"""
WITH {STAR_ROWS_SQL}
SELECT CAST(CASE grouping(r.r_name, star.customer_nation) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END
            AS INTEGER) AS level,
       r.r_name, star.customer_nation AS n_name,
       CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS revenue,
       count(*) AS lines
FROM star LEFT JOIN region r ON star.customer_regionkey = r.r_regionkey
GROUP BY ROLLUP (r.r_name, star.customer_nation)
"""


def top_suppliers_per_nation(spark: SparkSession, root: str) -> DataFrame:
    """The three suppliers with the most revenue in each supplier nation."""
    t = Tables(spark, root)
    lines = star_lines(t, ["l_extendedprice", "l_discount"], with_supplier=False)
    per_supp = lines.groupBy("l_suppkey").agg(F.sum(discounted_price()).cast(REVENUE)
                                              .alias("revenue"))
    ds = dim_supplier(t.src_supplier, t.nation).select("supplier_key", "s_name", "n_name")
    joined = per_supp.join(ds, per_supp.l_suppkey == ds.supplier_key, "inner")
    w = Window.partitionBy("n_name").orderBy(F.col("revenue").desc_nulls_last(),
                                              F.col("supplier_key"))
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 3)
    return ranked.select("n_name", F.col("rank").cast("int").alias("rank"),
                         F.col("supplier_key").alias("s_suppkey"), "s_name", "revenue")


TOP_SUPPLIERS_PER_NATION_SQL = f"""
WITH {STAR_ROWS_SQL},
per_supp AS (
  SELECT supplier_nation AS n_name, l_suppkey AS s_suppkey, s_name,
         CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS revenue
  FROM star GROUP BY 1, 2, 3)
SELECT n_name, CAST(rank AS INTEGER) AS rank, s_suppkey, s_name, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY n_name
                               ORDER BY revenue DESC NULLS LAST, s_suppkey) AS rank
  FROM per_supp) WHERE rank <= 3
"""


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, current lines, revenue and first and last order dates."""
    t = Tables(spark, root)
    orders = t.src_orders.select("o_orderkey", "o_custkey", "o_orderdate")
    per_orders = orders.groupBy(F.col("o_custkey").alias("oc")).agg(
        F.count(F.lit(1)).alias("orders"), F.min("o_orderdate").alias("first_order"),
        F.max("o_orderdate").alias("last_order"))
    cur = current_lines(t.src_lineitem, ["l_extendedprice", "l_discount"])
    lines = cur.join(orders.select("o_orderkey", "o_custkey"),
                     cur.l_orderkey == F.col("o_orderkey"), "inner")
    per_lines = lines.groupBy(F.col("o_custkey").alias("lc")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(discounted_price()).cast(REVENUE)
        .alias("revenue"))
    cust = t.src_customer.select("c_custkey")
    joined = (cust.join(per_orders, cust.c_custkey == per_orders.oc, "left")
              .join(per_lines, cust.c_custkey == per_lines.lc, "left"))
    return joined.select(
        "c_custkey", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "revenue",
        "first_order", "last_order")


CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH {CURRENT_LINES_SQL},
po AS (SELECT o_custkey, count(*) AS orders, min(o_orderdate) AS first_order,
              max(o_orderdate) AS last_order FROM src_orders GROUP BY o_custkey),
pl AS (SELECT o.o_custkey, count(*) AS lines,
              CAST(sum(l.l_extendedprice * (1 - l.l_discount)) AS DECIMAL(38,4)) AS revenue
       FROM current_lines l JOIN src_orders o ON l.l_orderkey = o.o_orderkey GROUP BY o.o_custkey)
SELECT c.c_custkey, coalesce(po.orders, 0) AS orders, coalesce(pl.lines, 0) AS lines,
       pl.revenue, po.first_order, po.last_order
FROM src_customer c LEFT JOIN po ON c.c_custkey = po.o_custkey
LEFT JOIN pl ON c.c_custkey = pl.o_custkey
"""


def late_delivery_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Share of each supplier's current lines received after their commit date."""
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_suppkey", "l_commitdate", "l_receiptdate"])
    late = F.coalesce(F.col("l_receiptdate") > F.col("l_commitdate"), F.lit(False))
    per_supp = cur.groupBy("l_suppkey").agg(F.count(F.lit(1)).alias("lines"),
                                            F.count(F.when(late, 1)).alias("late_lines"))
    supp = t.src_supplier.select("s_suppkey", "s_name")
    joined = per_supp.join(supp, per_supp.l_suppkey == supp.s_suppkey, "inner")
    return joined.select("s_suppkey", "s_name", "lines", "late_lines",
                         (F.col("late_lines").cast("double") / F.col("lines").cast("double"))
                         .alias("late_rate"))


LATE_DELIVERY_BY_SUPPLIER_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT s.s_suppkey, s.s_name, count(*) AS lines,
       count(*) FILTER (WHERE l.l_receiptdate > l.l_commitdate) AS late_lines,
       CAST(count(*) FILTER (WHERE l.l_receiptdate > l.l_commitdate) AS DOUBLE) / count(*)
         AS late_rate
FROM current_lines l JOIN src_supplier s ON l.l_suppkey = s.s_suppkey
GROUP BY s.s_suppkey, s.s_name
"""


def late_lines_by_ship_mode(spark: SparkSession, root: str) -> DataFrame:
    """Share of current lines received after their commit date, per ship mode and ship year.

    Lines without a ship date, commit date or receipt date are left out;
    a null ship mode is its own group.
    """
    t = Tables(spark, root)
    cur = current_lines(t.src_lineitem, ["l_shipmode", "l_shipdate", "l_commitdate",
                                         "l_receiptdate"])
    known = cur.where(F.col("l_shipdate").isNotNull() & F.col("l_commitdate").isNotNull()
                      & F.col("l_receiptdate").isNotNull())
    late = F.col("l_receiptdate") > F.col("l_commitdate")
    per = known.groupBy("l_shipmode", F.year("l_shipdate").alias("ship_year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(late, 1)).alias("late_lines"))
    return per.select("l_shipmode", "ship_year", "lines", "late_lines",
                      (F.col("late_lines").cast("double") / F.col("lines").cast("double"))
                      .alias("late_rate"))


LATE_LINES_BY_SHIP_MODE_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT l_shipmode, CAST(year(l_shipdate) AS INTEGER) AS ship_year, count(*) AS lines,
       count(*) FILTER (WHERE l_receiptdate > l_commitdate) AS late_lines,
       CAST(count(*) FILTER (WHERE l_receiptdate > l_commitdate) AS DOUBLE) / count(*)
         AS late_rate
FROM current_lines
WHERE l_shipdate IS NOT NULL AND l_commitdate IS NOT NULL AND l_receiptdate IS NOT NULL
GROUP BY 1, 2
"""


def retention_by_cohort(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers and orders per quarter of first order and quarter of ordering.

    Orders shrink to one row per customer and quarter before the first
    quarter is looked up. Orders without a date or a known customer are
    left out.
    """
    quarter = F.trunc("o_orderdate", "quarter").alias("quarter")
    active = (orders.where(F.col("o_orderdate").isNotNull()).groupBy("o_custkey", quarter)
              .agg(F.count(F.lit(1)).alias("orders"))
              .join(customers, F.col("o_custkey") == F.col("c_custkey"), "left_semi"))
    first = F.min("quarter").over(Window.partitionBy("o_custkey"))
    since = F.months_between("quarter", "cohort_start") / 3
    quarters = active.withColumn("cohort_start", first).groupBy(
        "cohort_start", since.cast("int").alias("quarters_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"))
    # Every customer of a cohort ordered in its first quarter.
    size = F.max("customers").over(Window.partitionBy("cohort_start"))
    return quarters.withColumn("cohort_size", size).withColumn(
        "retention", F.col("customers") / F.col("cohort_size"))


def customer_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """How many customers keep ordering in the quarters after their first order."""
    t = Tables(spark, root)
    return retention_by_cohort(t.src_orders, t.src_customer)


CUSTOMER_RETENTION_BY_COHORT_SQL = """
WITH dated AS (
  SELECT o_custkey, date_trunc('quarter', o_orderdate) AS quarter FROM src_orders
  WHERE o_orderdate IS NOT NULL AND o_custkey IN (SELECT c_custkey FROM src_customer)),
cohorts AS (SELECT o_custkey, min(quarter) AS cohort_start FROM dated GROUP BY 1),
sizes AS (SELECT cohort_start, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT CAST(cohort_start AS DATE), CAST(date_diff('quarter', cohort_start, quarter) AS INTEGER) AS quarters_since,
       count(DISTINCT o_custkey) AS customers, count(*) AS orders, any_value(cohort_size) AS cohort_size,
       count(DISTINCT o_custkey) / any_value(cohort_size) AS retention
FROM dated JOIN cohorts USING (o_custkey) JOIN sizes USING (cohort_start)
GROUP BY 1, 2, cohort_start
"""


def revenue_changes(lines: DataFrame) -> DataFrame:
    """What each extraction batch added to revenue and what its corrections changed.

    Repeated rows of one version collapse before the shuffle; the version
    with the largest quantity, price and discount counts. A line's versions
    are then compared with the ones before them.
    """
    measures = ["l_quantity", "l_extendedprice", "l_discount"]
    versions = lines.groupBy(*LINE_KEY, "loaded_at", "batch_id").agg(F.max(F.struct(*measures)).alias("now"))
    value = F.coalesce(discounted_price("now.l_extendedprice", "now.l_discount"), F.lit(0))
    history = Window.partitionBy(*LINE_KEY).orderBy("loaded_at", "batch_id")
    steps = versions.withColumn("value", value).select(
        "batch_id", "now", "value", F.lag("now").over(history).alias("before"),
        F.lag("value").over(history).alias("value_before"))
    new, same = F.col("before").isNull(), F.col("now").eqNullSafe(F.col("before"))

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(REVENUE)

    return steps.groupBy("batch_id").agg(
        F.count_if(new).alias("new_lines"), total(F.when(new, F.col("value"))).alias("new_revenue"),
        F.count_if(~new & ~same).alias("corrected_lines"), F.count_if(~new & same).alias("repeated_lines"),
        total(F.col("value") - F.col("value_before")).alias("revenue_change"))


def revenue_change_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Explain how reported revenue moved with each extraction batch."""
    return revenue_changes(Tables(spark, root).src_lineitem)


REVENUE_CHANGE_BY_BATCH_SQL = """
WITH ranked AS (
  SELECT *, coalesce(l_extendedprice * (1 - l_discount), 0) AS value, row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber, loaded_at, batch_id
    ORDER BY l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST) AS place
  FROM src_lineitem),
steps AS (
  SELECT *, row_number() OVER history AS step, lag(value) OVER history AS value_before,
         l_quantity IS DISTINCT FROM lag(l_quantity) OVER history
         OR l_extendedprice IS DISTINCT FROM lag(l_extendedprice) OVER history
         OR l_discount IS DISTINCT FROM lag(l_discount) OVER history AS differs
  FROM ranked WHERE place = 1
  WINDOW history AS (PARTITION BY l_orderkey, l_linenumber ORDER BY loaded_at, batch_id))
SELECT batch_id, count(*) FILTER (WHERE step = 1) AS new_lines,
       CAST(coalesce(sum(value) FILTER (WHERE step = 1), 0) AS DECIMAL(38,4)) AS new_revenue,
       count(*) FILTER (WHERE step > 1 AND differs) AS corrected_lines,
       count(*) FILTER (WHERE step > 1 AND NOT differs) AS repeated_lines,
       CAST(coalesce(sum(value - value_before) FILTER (WHERE step > 1), 0) AS DECIMAL(38,4)) AS revenue_change
FROM steps GROUP BY batch_id
"""
