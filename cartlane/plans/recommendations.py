"""What to offer with a product or a basket: related products and suggestions from mined rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import affinity as A
from ..operators.joins import join_dimension
from ..session import warehouse_root
from ..sources.store import TableStore
from .context import open_star
from .mining_jobs import full_population_rules


def related_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products most strongly bought together with each product, over all orders.

    Rare products count like any other; products unknown to the catalogue are included.
    """
    star = open_star(spark, source_dir)
    return A.related_items(star.fact_orders, 10, star.max_broadcast_rows)


def basket_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that the mined rules suggest for each customer's latest basket."""
    star = open_star(spark, source_dir)
    rules = full_population_rules(spark, source_dir)
    mined = TableStore(spark, warehouse_root(spark, source_dir, "mining-full"))
    singles = (mined.read("frequent_itemsets").where(F.col("size") == 1)
               .select(F.col("items")[0].alias("item"), "freq"))
    named = join_dimension(star.fact_orders.select("user_id", "order_number", "order_id", "product_id"),
                           star.dim_product.select("product_id", "product_name"), "product_id", "inner",
                           star.max_broadcast_rows, dim_rows=star.row_counts.get("dim_product"))
    suggested = A.recommend(A.latest_baskets(named), rules, singles, star.max_broadcast_rows)
    return suggested.select("user_id", F.col("item").alias("product_name"), "order_id", "confidence")
