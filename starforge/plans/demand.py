"""Forecast how much of each part will ship in the coming months.

Most parts ship in few months of a year, so a trend per part would follow
noise. A part's level is the exponentially smoothed mean of its monthly
quantities, months without a shipment included. The smoothing weights
depend only on a month's age, so the level is one weighted sum per part,
which Spark combines in every map task before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.current import current_lines
from starforge.sources.tables import Tables

#: Weight of a month relative to the month after it.
DECAY = 0.9
#: Months to forecast.
HORIZON = 3


def forecast_demand(shipments: DataFrame, parts: DataFrame, decay: float = DECAY,
                    horizon: int = HORIZON) -> DataFrame:
    """Expected quantity per part and coming month.

    ``shipments`` has ``l_partkey``, ``l_shipdate`` and ``l_quantity``. The
    newest month seen may still be filling: it is neither learned from nor
    forecast. Rows without a date or quantity are skipped; a part without
    earlier shipments is expected to ship nothing, and with no shipments at
    all there is no month to forecast. Returns ``part_key``, ``month`` (its
    first day), ``months_of_history`` and ``expected_quantity``.
    """
    month = F.trunc("l_shipdate", "month")
    newest = shipments.agg(F.max(month)).scalar()
    monthly = (shipments.where(F.col("l_quantity").isNotNull() & (month < newest))
               .groupBy("l_partkey", month.alias("month")).agg(F.sum("l_quantity").cast("double").alias("quantity")))
    aged = monthly.withColumn("age", F.months_between(newest, "month") - 1)
    levels = aged.groupBy("l_partkey").agg(
        F.sum(F.col("quantity") * F.pow(F.lit(decay), "age")).alias("weighted"),
        (F.max("age") + 1).cast("int").alias("months"))
    # Weights of all months since the part's first shipment, as a geometric sum.
    level = F.col("weighted") * (1 - decay) / (1 - F.pow(F.lit(decay), "months"))
    return (parts.join(levels, F.col("p_partkey") == F.col("l_partkey"), "left")
            .select(F.col("p_partkey").alias("part_key"), F.coalesce("months", F.lit(0)).alias("months_of_history"),
                    F.coalesce(level, F.lit(0.0)).alias("expected_quantity"),
                    F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
            .select("part_key", F.add_months(newest, F.col("ahead")).alias("month"),
                    "months_of_history", "expected_quantity")
            .where(F.col("month").isNotNull()))


def forecast_part_demand(spark: SparkSession, root: str) -> DataFrame:
    """Expected shipped quantity of every part in each of the next three months."""
    t = Tables(spark, root)
    return forecast_demand(current_lines(t.src_lineitem, ["l_partkey", "l_shipdate", "l_quantity"]), t.src_part)
