"""Pricing measures: discounted price, charge and the pricing summary.

All arithmetic stays in decimal so sums are exact; a mean is the exact
decimal sum cast to double and divided by the count of non-null values.
The summary is split into *partials* (sums and counts) and a *final*
projection, so a job can aggregate lines by a narrow key first (a map-side
combine shrinks the data to one row per key and task), join the small
result to its dimensions, and then combine partials per report group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_QTY = T.DecimalType(38, 2)
SUM_PRICE = T.DecimalType(38, 2)
SUM_DISC_PRICE = T.DecimalType(38, 4)
SUM_CHARGE = T.DecimalType(38, 6)
REVENUE = T.DecimalType(38, 4)


def discounted_price(price: str = "l_extendedprice", discount: str = "l_discount") -> Column:
    """Extended price × (1 − discount), exact decimal(17,4)."""
    return F.col(price) * (F.lit(1) - F.col(discount))


def charge(price: str = "l_extendedprice", discount: str = "l_discount", tax: str = "l_tax") -> Column:
    """Discounted price × (1 + tax), unrounded decimal(24,6)."""
    return discounted_price(price, discount) * (F.lit(1) + F.col(tax))


def shipped_by(cutoff, ship_date: str = "l_shipdate") -> Column:
    """Lines shipped on or before ``cutoff``; a null ship date never qualifies."""
    return F.col(ship_date) <= F.lit(cutoff)


def mean(total: Column, count: Column) -> Column:
    """Exact sum as double over a count; null when nothing was counted."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def revenue_sum(price: str = "l_extendedprice", discount: str = "l_discount") -> Column:
    """Sum of discounted price as decimal(38,4); null terms are skipped."""
    return F.sum(discounted_price(price, discount)).cast(REVENUE)


# Names of the partial columns of the pricing summary.
PRICING_PARTIALS = (
    "p_sum_qty", "p_sum_price", "p_sum_disc_price", "p_sum_charge", "p_sum_disc",
    "p_n_qty", "p_n_price", "p_n_disc", "p_lines",
)

PRICING_COLUMNS = (
    "sum_qty", "sum_base_price", "sum_disc_price", "sum_charge",
    "avg_qty", "avg_price", "avg_disc", "count_order",
)


def pricing_partials(lines: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group: decimal sums and non-null counts of the line measures."""
    return lines.groupBy(*by).agg(
        F.sum("l_quantity").alias("p_sum_qty"),
        F.sum("l_extendedprice").alias("p_sum_price"),
        F.sum(discounted_price()).alias("p_sum_disc_price"),
        F.sum(charge()).alias("p_sum_charge"),
        F.sum("l_discount").alias("p_sum_disc"),
        F.count("l_quantity").alias("p_n_qty"),
        F.count("l_extendedprice").alias("p_n_price"),
        F.count("l_discount").alias("p_n_disc"),
        F.count(F.lit(1)).alias("p_lines"),
    )


def pricing_final(partials: DataFrame, by: list[str]) -> DataFrame:
    """Combine partials per ``by`` into the ten-column pricing summary.

    Sums of all-null groups stay null; ``count_order`` counts lines. The
    final expressions sit inside the one aggregation.
    """
    def total(c: str) -> Column:
        return F.sum(c)

    return partials.groupBy(*by).agg(
        total("p_sum_qty").cast(SUM_QTY).alias("sum_qty"),
        total("p_sum_price").cast(SUM_PRICE).alias("sum_base_price"),
        total("p_sum_disc_price").cast(SUM_DISC_PRICE).alias("sum_disc_price"),
        total("p_sum_charge").cast(SUM_CHARGE).alias("sum_charge"),
        mean(total("p_sum_qty"), total("p_n_qty")).alias("avg_qty"),
        mean(total("p_sum_price"), total("p_n_price")).alias("avg_price"),
        mean(total("p_sum_disc"), total("p_n_disc")).alias("avg_disc"),
        total("p_lines").cast("bigint").alias("count_order"),
    )


def pricing_summary(lines: DataFrame, by: list[str]) -> DataFrame:
    """Pricing summary of ``lines`` grouped by ``by`` in one aggregation."""
    return pricing_final(pricing_partials(lines, by), by)


# DuckDB text of the ten summary columns over a relation aliased ``l``.
PRICING_SELECT_SQL = """
  CAST(sum(l.l_quantity) AS DECIMAL(38,2)) AS sum_qty,
  CAST(sum(l.l_extendedprice) AS DECIMAL(38,2)) AS sum_base_price,
  CAST(sum(l.l_extendedprice * (1 - l.l_discount)) AS DECIMAL(38,4)) AS sum_disc_price,
  CAST(sum(l.l_extendedprice * (1 - l.l_discount) * (1 + l.l_tax)) AS DECIMAL(38,6)) AS sum_charge,
  CAST(sum(l.l_quantity) AS DOUBLE) / count(l.l_quantity) AS avg_qty,
  CAST(sum(l.l_extendedprice) AS DOUBLE) / count(l.l_extendedprice) AS avg_price,
  CAST(sum(l.l_discount) AS DOUBLE) / count(l.l_discount) AS avg_disc,
  count(*) AS count_order"""
