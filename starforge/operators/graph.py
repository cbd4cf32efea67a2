"""Connected components of a bipartite graph by alternating min-label propagation.

Entities (suppliers) are linked when they share an item (a part). Instead
of joining the edge list with itself, which emits every pair of entities
per item and grows quadratically with a popular item, labels travel
through the items: each round, every item takes the least label among its
entities, then every entity takes the least label among its items. Both
steps are ``min`` aggregations with a map-side combine, so an entity
linked to a quarter of all items costs one partial result per task. After
each round the labels are cut from their lineage with a reliable
checkpoint, and the loop stops when no label changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.workspace import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, item: str) -> DataFrame:
    """Label every node with the least node id of its component.

    ``nodes`` has the column ``node``; ``edges`` links ``node`` to ``item``.
    Returns ``node``, ``group_id`` (least node in the component) and
    ``group_size`` (nodes in the component).
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    links = edges.select(node, item).where(F.col(node).isNotNull() & F.col(item).isNotNull())
    links = links.distinct().checkpoint(eager=True)
    all_nodes = nodes.select(node).unionByName(links.select(node)).distinct()
    labels = all_nodes.select(node, F.col(node).alias("label")).checkpoint(eager=True)
    moved = 1
    while moved:
        item_label = (links.join(labels, node).groupBy(item)
                      .agg(F.min("label").alias("item_label")))
        reached = (links.join(item_label, item).groupBy(node)
                   .agg(F.min("item_label").alias("reached")))
        nxt = (labels.join(reached, node, "left")
               .select(node, F.least("label", F.coalesce("reached", "label")).alias("label"),
                       (F.col("reached") < F.col("label")).alias("_moved"))
               .checkpoint(eager=True))
        moved = nxt.where(F.col("_moved")).limit(1).count()
        # Each label's own label is nearer to the least: following it halves what is left of a long chain.
        further = nxt.select(F.col(node).alias("label"), F.col("label").alias("next"))
        labels = nxt.join(further, "label").select(node, F.col("next").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(node, F.col("label").alias("group_id"),
                                              "group_size")
