"""Run a caller's SQL over the star tables, exposed by name as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import star
from starforge.sources.tables import Tables


def star_views(t: Tables) -> dict[str, DataFrame]:
    """The star tables built from the extracts, by name."""
    return {
        "dim_supplier": star.dim_supplier(t.src_supplier, t.nation),
        "dim_customer": star.dim_customer(t.src_customer, t.nation),
        "dim_part": star.dim_part(t.src_part),
        "dim_nation": star.dim_nation(t.nation, t.region),
        "dim_date": star.dim_date(t.src_lineitem),
        "fact_lineitem": star.fact_lineitem(t.src_lineitem, t.src_orders),
    }


def run_star_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str,
                 args: dict | None = None) -> DataFrame:
    """Register ``tables`` as session views under their names and run ``sql`` over them.

    ``args`` binds named parameters (``:name`` in the text), so callers pass
    values without building SQL strings. Catalyst plans the text like any
    DataFrame, so filters and column pruning reach the underlying scans.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


# Lines, units and earliest shipment per quarter and region of the buyer, for one year.
QUARTERLY_SHIPMENTS_SQL = """
WITH shipped AS (
  SELECT quarter, customer_key, ship_date, l_quantity
  FROM fact_lineitem JOIN dim_date ON ship_date = full_date
  WHERE year = :year
)
SELECT quarter, region.r_name AS region, count(*) AS lines, sum(l_quantity) AS units, min(ship_date) AS first_shipped
FROM shipped JOIN dim_customer USING (customer_key) JOIN dim_nation region USING (n_name)
GROUP BY quarter, region.r_name
"""


def star_sql(spark: SparkSession, root: str) -> DataFrame:
    """Shipments of 1996 per quarter and buyer's region, as SQL text over the star tables built from ``root``."""
    return run_star_sql(spark, star_views(Tables(spark, root)), QUARTERLY_SHIPMENTS_SQL, {"year": 1996})
