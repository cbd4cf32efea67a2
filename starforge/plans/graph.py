"""Supplier substitution groups: suppliers connected through parts they both offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.current import offers
from starforge.operators.graph import connected_components
from starforge.sources.tables import Tables


def supplier_groups(supplier: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Each supplier with the least supplier key of its group and the group's size.

    Two suppliers are linked when both offer a part; groups close this
    relation transitively. Every supplier and every offering supplier key
    is a node; a supplier sharing no part is its own group.
    """
    edges = offers(partsupp).select(F.col("ps_suppkey").alias("s_suppkey"),
                                    F.col("ps_partkey").alias("part"))
    nodes = supplier.select("s_suppkey")
    return connected_components(nodes, edges, "s_suppkey", "part")


def supplier_substitution_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group suppliers that can stand in for each other through shared parts."""
    t = Tables(spark, root)
    return supplier_groups(t.src_supplier, t.src_partsupp)
