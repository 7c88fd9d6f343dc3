"""Products that go together: similarity over shared baskets, and rules applied to baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import DEFAULT_BROADCAST_ROWS, HOT_KEY_SHARE, broadcast_if_small, join_dimension


def related_items(lines: DataFrame, top: int = 10, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                  hot_share: float = HOT_KEY_SHARE) -> DataFrame:
    """The ``top`` products most similar to each product, by the baskets they share.

    ``lines`` holds one row per (order_id, product_id). Similarity is the number of
    baskets with both products over the number with at least one of them; equal
    fractions are ranked by the smaller related product.

    Each product's basket count travels with its lines, so pairs need no further join.
    Pairs are formed once, within an order, and counted by both products: the pairs of
    a product that sits in most baskets spread over all tasks, and each task keeps only
    its own best ``top`` before products are ranked.
    """
    sizes = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    items = join_dimension(lines.select("order_id", "product_id"), sizes, "product_id", "inner",
                           max_broadcast_rows, hot_share).repartition("order_id")
    one, other = items.alias("one"), items.alias("other")
    shared = (one.join(other, (F.col("one.order_id") == F.col("other.order_id"))
                       & (F.col("one.product_id") < F.col("other.product_id")))
              .groupBy(F.col("one.product_id").alias("a"), F.col("other.product_id").alias("b"),
                       F.col("one.baskets").alias("baskets_a"), F.col("other.baskets").alias("baskets_b"))
              .agg(F.count(F.lit(1)).alias("shared_orders")))
    both_ways = F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_product_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_product_id"))))
    pairs = shared.select(both_ways.alias("pair"), "shared_orders",
                          (F.col("shared_orders") / (F.col("baskets_a") + F.col("baskets_b") - F.col("shared_orders")))
                          .alias("similarity")).select("pair.*", "shared_orders", "similarity")
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "related_product_id")
    return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("product_id", "rank", "related_product_id", "shared_orders", "similarity"))


def latest_baskets(lines: DataFrame, item: str = "product_name") -> DataFrame:
    """``(user_id, order_id, items)`` of each customer's order with the highest number.

    ``lines`` needs user_id, order_number, order_id and the item; rows without a user or a
    number are left out. Equal numbers are decided by the larger order_id.
    """
    latest = Window.partitionBy("user_id").orderBy(F.desc("order_number"), F.desc("order_id"))
    known = lines.where(F.col("user_id").isNotNull() & F.col("order_number").isNotNull() & F.col(item).isNotNull())
    return (known.withColumn("__rank", F.rank().over(latest)).where(F.col("__rank") == 1)
            .groupBy("user_id", "order_id").agg(F.collect_set(item).alias("items")))


def with_rarest_antecedent(rules: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Rules with ``anchor``, the antecedent that fewest baskets hold (ties by name)."""
    counted = (rules.select("antecedents", F.explode("antecedents").alias("item")).distinct()
               .join(item_counts.select("item", "freq"), "item"))
    anchors = counted.groupBy("antecedents").agg(F.min(F.struct("freq", "item")).alias("rarest"))
    return rules.join(anchors, "antecedents").select(*rules.columns, F.col("rarest.item").alias("anchor"))


def recommend(baskets: DataFrame, rules: DataFrame, item_counts: DataFrame,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Items that rules suggest for each basket and that it does not hold.

    A rule applies to a basket with all its antecedents. To find such baskets, a rule is
    looked up by its rarest antecedent only and then compared with the whole basket, so
    frequent items bring few candidates. ``item_counts`` gives ``freq`` per ``item``.
    Returns ``(user_id, item, order_id, confidence)`` with the best applying rule's confidence.
    """
    indexed = with_rarest_antecedent(rules.select("antecedents", "consequents", "confidence"), item_counts)
    candidates = (baskets.select("user_id", "order_id", "items", F.explode("items").alias("anchor"))
                  .join(broadcast_if_small(indexed, max_broadcast_rows), "anchor"))
    applying = candidates.where(F.size(F.array_except("antecedents", "items")) == 0)
    suggested = applying.select("user_id", "order_id", "confidence",
                                F.explode(F.array_except("consequents", "items")).alias("item"))
    return suggested.groupBy("user_id", "item", "order_id").agg(F.max("confidence").alias("confidence"))
