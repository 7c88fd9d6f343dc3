"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node can reach: columns ``node`` and ``component``.

    ``links`` has the 64-bit columns ``a`` and ``b``. In each round a node takes
    the smallest label next to it, hands it to the node that labelled it before,
    and then skips to its label's own label, so long chains shorten quickly.
    Nodes without links do not appear; an empty table gives an empty one.
    """
    both = saved(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")))
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), F.col("component").alias("offer")), "b")
            .join(labels.select(F.col("node").alias("a"), F.col("component").alias("held")), "a")
            .where("offer < held")
        )
        offers = near.select(F.explode(F.array("a", "held")).alias("node"), "offer").groupBy("node").agg(F.min("offer").alias("offer"))
        moved = saved(labels.join(offers, "node", "left").select("node", F.least("component", "offer").alias("component"), F.col("offer").isNotNull().alias("moved")))
        if not moved.where("moved").limit(1).count():
            return labels
        parents = moved.select(F.col("node").alias("component"), F.col("component").alias("parent"))
        labels = saved(moved.join(parents, "component").select("node", F.col("parent").alias("component")))
