"""Connected components of a bipartite membership graph (items ↔ groups).

Two items are linked when some group contains both, e.g. products bought in the same
order.  Rather than materialising every item pair inside a group (quadratic in the
group size), the graph shrinks: each node joins the smallest node it shares a group with,
chains of such joins are shortened, and joined nodes are merged into one.  Groups left
with one node are finished and drop out, so few rounds settle long chains, too.  Each
round ends in a stored table: lineage stays short and a lost executor recomputes at most
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import stored


def connected_components(edges: DataFrame, item: str, group: str) -> DataFrame:
    """``edges`` holds ``(item, group)`` memberships.  Returns ``(item, component)``
    where ``component`` is the smallest item id in the item's component.  Items must
    be non-NULL; an item in no shared group is its own component."""
    labels = stored(edges.select(item).distinct().withColumn("component", F.col(item)), "labels")
    links = (edges.where(F.col(group).isNotNull())
             .select(F.col(item).alias("_node"), F.col(group).alias("_group")).distinct())
    while True:
        shared = (links.groupBy("_group")
                  .agg(F.min("_node").alias("_least"), F.max("_node").alias("_most"))
                  .where(F.col("_least") < F.col("_most")).select("_group", "_least"))
        active = stored(links.join(shared, "_group"), "links")
        if active.isEmpty():
            return labels
        parents = active.groupBy("_node").agg(F.min("_least").alias("_parent"))
        parents = stored(_jump(_jump(stored(parents, "parents"))), "parents")
        links = (active.join(parents, "_node")
                 .select(F.col("_parent").alias("_node"), "_group").distinct())
        labels = stored(
            labels.join(parents, labels["component"] == parents["_node"], "left")
            .select(item, F.coalesce("_parent", "component").alias("component")), "labels")


def _jump(parents: DataFrame) -> DataFrame:
    """Point every node at its parent's parent."""
    above = parents.select(F.col("_node").alias("_parent"), F.col("_parent").alias("_above"))
    return (parents.join(above, "_parent", "left")
            .select("_node", F.coalesce("_above", "_parent").alias("_parent")))
