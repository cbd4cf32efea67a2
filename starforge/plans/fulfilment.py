"""Order fulfilment: the daily backlog, who gets the stock there is, and parts that sell together."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.measures import REVENUE, discounted_price
from starforge.operators.current import CURRENT_LINES_SQL, OFFERS_SQL, current_lines, offers
from starforge.sources.tables import Tables
from starforge.workspace import stored

QUANTITY = "decimal(10,2)"
#: Pairs of parts that one task counts.
TASK_PAIRS = 2_000_000


def daily_order_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Orders and lines placed but not yet shipped at the end of each day, and their value.

    A line joins the backlog on its order's date and leaves it on its ship date, so
    each day's changes are summed first and only the days are added up in order.
    An order is open for as long as its last line is.
    """
    t = Tables(spark, root)
    lines = current_lines(t.src_lineitem, ["l_shipdate", "l_extendedprice", "l_discount"]).where("l_shipdate IS NOT NULL")
    orders = t.src_orders.where("o_orderdate IS NOT NULL").select("o_orderkey", "o_orderdate")
    placed = lines.join(orders, lines.l_orderkey == orders.o_orderkey, "inner").select(
        "l_orderkey", "o_orderdate", "l_shipdate", F.coalesce(discounted_price(), F.lit(0)).cast(REVENUE).alias("value"),
        F.monotonically_increasing_id().alias("place"))
    # The join leaves an order's lines side by side, so looking at them together sorts and holds nothing more.
    order = Window.partitionBy("l_orderkey")
    placed = placed.select(
        "o_orderdate", "l_shipdate", "value", (F.max("place").over(order) == F.col("place")).alias("stands_for_order"),
        F.min("o_orderdate").over(order).alias("opened"), F.max("l_shipdate").over(order).alias("closed"))

    def change(day: str, sign: int, orders: int, lines: int) -> F.Column:
        return F.struct(F.col(day).alias("day"), F.lit(sign).alias("sign"), F.lit(orders).alias("orders"), F.lit(lines).alias("lines"))

    of_line = F.array(change("o_orderdate", 1, 0, 1), change("l_shipdate", -1, 0, 1))
    of_order = F.array(change("opened", 1, 1, 0), change("closed", -1, 1, 0))
    at = F.explode(F.when(F.col("stands_for_order"), F.concat(of_line, of_order)).otherwise(of_line)).alias("at")
    # What is shipped before it is ordered is never open, but its dates still count for the first and the last day.
    open_line, open_order = F.col("o_orderdate") < F.col("l_shipdate"), F.col("opened") < F.col("closed")
    changes = placed.select(open_line.cast("int").alias("line"), open_order.cast("int").alias("order"), "value", at).groupBy("at.day").agg(
        F.sum(F.col("at.sign") * F.col("at.orders") * F.col("order")).alias("orders"),
        F.sum(F.col("at.sign") * F.col("at.lines") * F.col("line")).alias("lines"),
        F.sum(F.when((F.col("at.lines") == 1) & (F.col("line") == 1), F.when(F.col("at.sign") == 1, F.col("value")).otherwise(-F.col("value")))).alias("value"),
        F.max(F.col("at.sign") == 1).alias("ordered"), F.max(F.col("at.sign") == -1).alias("shipped"))
    # One row a day from here on.
    days, every = Window.orderBy("day"), Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(
        "day", F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.col("day")).alias("until"),
        F.min(F.when(F.col("ordered"), F.col("day"))).over(every).alias("first"), F.max(F.when(F.col("shipped"), F.col("day"))).over(every).alias("last"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind).alias(f"open_{c}") for c, kind in (("orders", "long"), ("lines", "long"), ("value", REVENUE))])
    return totals.withColumn("day", F.explode(F.sequence("day", "until"))).where("day BETWEEN first AND last").drop("until", "first", "last")


DAILY_ORDER_BACKLOG_SQL = f"""
WITH {CURRENT_LINES_SQL},
placed AS (SELECT l.*, o.o_orderdate FROM current_lines l JOIN src_orders o ON l.l_orderkey = o.o_orderkey
           WHERE o_orderdate IS NOT NULL AND l_shipdate IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(o_orderdate), max(l_shipdate), INTERVAL 1 DAY)) AS DATE) AS day FROM placed)
SELECT day, count(DISTINCT l_orderkey) AS open_orders, count(l_orderkey) AS open_lines,
       CAST(coalesce(sum(l_extendedprice * (1 - l_discount)), 0) AS DECIMAL(38, 4)) AS open_value
FROM days LEFT JOIN placed ON o_orderdate <= day AND day < l_shipdate
GROUP BY day
"""


def allocate_stock_to_open_lines(spark: SparkSession, root: str) -> DataFrame:
    """What each open line gets of its offer's stock, oldest orders first, and what it lacks.

    The quantities ahead of a line are those of earlier days, summed per day, and
    those before it on its own day. So a part that everyone orders is worked on
    day by day in many tasks. Lines without an offer wait for nothing.
    """
    t = Tables(spark, root)
    lines = current_lines(t.src_lineitem, ["l_partkey", "l_suppkey", "l_linestatus", "l_quantity"]).where("l_linestatus = 'O'")
    orders = t.src_orders.select("o_orderkey", "o_orderdate")
    stock = offers(t.src_partsupp, ["ps_availqty"])
    wanted = lines.join(orders, lines.l_orderkey == orders.o_orderkey, "left").join(
        stock, (lines.l_partkey == stock.ps_partkey) & (lines.l_suppkey == stock.ps_suppkey), "left")
    quantity = F.greatest(F.coalesce("l_quantity", F.lit(0)), F.lit(0)).cast(QUANTITY)
    # Lines without stock form groups of their own orders instead of one large group.
    wanted = wanted.withColumn("quantity", quantity).withColumn("alone", F.when(F.col("ps_availqty").isNull(), F.col("l_orderkey")))
    offer = ["l_partkey", "l_suppkey", "alone"]
    by_day = wanted.groupBy(*offer, "o_orderdate").agg(F.sum("quantity").alias("on_day"))
    earlier = Window.partitionBy(*offer).orderBy(F.col("o_orderdate").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_day.select(*[F.col(c).alias(f"of_{c}") for c in (*offer, "o_orderdate")], F.coalesce(F.sum("on_day").over(earlier), F.lit(0)).alias("days_ahead"))
    same_day = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*offer, "o_orderdate")]
    before = Window.partitionBy(*offer, "o_orderdate").orderBy("l_orderkey", "l_linenumber").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("days_ahead") + F.coalesce(F.sum("quantity").over(before), F.lit(0))
    left = F.greatest(F.coalesce("ps_availqty", F.lit(0)) - ahead, F.lit(0))
    return wanted.join(by_day, same_day, "inner").withColumn("served", F.least("quantity", left).cast(QUANTITY)).select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "served", (F.col("quantity") - F.col("served")).cast(QUANTITY).alias("short"))


ALLOCATE_STOCK_TO_OPEN_LINES_SQL = f"""
WITH {CURRENT_LINES_SQL}, {OFFERS_SQL},
wanted AS (
  SELECT l.l_orderkey, l_linenumber, l_partkey, l_suppkey, greatest(coalesce(l_quantity, 0), 0) AS quantity,
         greatest(coalesce(ps_availqty, 0), 0) AS stock, o_orderdate
  FROM current_lines l LEFT JOIN src_orders o ON l.l_orderkey = o.o_orderkey
       LEFT JOIN offers p ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
  WHERE l_linestatus = 'O'),
queued AS (
  SELECT *, sum(quantity) OVER (PARTITION BY l_partkey, l_suppkey
                                ORDER BY o_orderdate NULLS LAST, l_orderkey, l_linenumber) - quantity AS ahead
  FROM wanted)
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey,
       CAST(least(quantity, greatest(stock - ahead, 0)) AS DECIMAL(10, 2)) AS served,
       CAST(quantity - least(quantity, greatest(stock - ahead, 0)) AS DECIMAL(10, 2)) AS short
FROM queued
"""


def parts_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of parts that two or more orders hold, with how much more often than chance.

    Most pairs occur once, so they are not combined before they move, and tasks get so many pairs each, however many there are.
    """
    lines = current_lines(Tables(spark, root).src_lineitem, ["l_partkey"]).where("l_partkey IS NOT NULL")
    baskets = stored(lines.groupBy("l_orderkey").agg(F.sort_array(F.collect_set("l_partkey")).alias("parts")), "baskets")
    size = F.size("parts").cast("long")
    every, formed = baskets.agg(F.count("l_orderkey"), F.coalesce(F.sum(size * (size - 1) / 2), F.lit(0))).first()
    times = baskets.select(F.explode("parts").alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("times"))
    later = F.expr("slice(parts, place + 2, size(parts))")
    pairs = baskets.where("l_orderkey IS NOT NULL").select("parts", F.posexplode("parts").alias("place", "part_a")).select("part_a", F.explode(later).alias("part_b"))
    pairs = pairs.repartition(ceil(formed / TASK_PAIRS) or 1, "part_a", "part_b").groupBy("part_a", "part_b").agg(
        F.count(F.lit(1)).alias("orders")).where("orders > 1")
    of_a, of_b = (times.select(F.col("part").alias(f"part_{x}"), F.col("times").alias(f"times_{x}")) for x in "ab")
    return pairs.join(of_a, "part_a").join(of_b, "part_b").select(
        "part_a", "part_b", "orders", (F.col("orders") / F.lit(every)).alias("support"),
        (F.col("orders").cast("double") * F.lit(every) / (F.col("times_a").cast("double") * F.col("times_b"))).alias("lift"))


PARTS_BOUGHT_TOGETHER_SQL = f"""
WITH {CURRENT_LINES_SQL},
baskets AS (SELECT DISTINCT l_orderkey, l_partkey FROM current_lines WHERE l_partkey IS NOT NULL),
sizes AS (SELECT l_partkey, count(*) AS times FROM baskets GROUP BY l_partkey),
total AS (SELECT count(DISTINCT l_orderkey) AS baskets FROM baskets)
SELECT a.l_partkey AS part_a, b.l_partkey AS part_b, count(*) AS orders,
       CAST(count(*) AS DOUBLE) / any_value(baskets) AS support,
       CAST(count(*) AS DOUBLE) * any_value(baskets) / (any_value(sa.times) * any_value(sb.times)) AS lift
FROM baskets a JOIN baskets b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
     JOIN sizes sa ON sa.l_partkey = a.l_partkey JOIN sizes sb ON sb.l_partkey = b.l_partkey, total
GROUP BY a.l_partkey, b.l_partkey HAVING count(*) > 1
"""
