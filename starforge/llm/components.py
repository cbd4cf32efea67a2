"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.workspace import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node`` and ``component``.

    ``links`` has two whole-number columns. Nodes without a link to another
    one are not returned. Each round hangs every node's larger neighbours, then
    its smaller ones, on the smallest it knows, so paths shorten by half or
    more; the rounds end when nothing moves. No node's neighbours are gathered.
    """
    checkpoint_root(links.sparkSession)
    one, other = (F.col(c) for c in links.columns)
    edges = links.filter(one != other).select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.toDF("a", "b"))
        edges = small.distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select("b", "b").distinct())
