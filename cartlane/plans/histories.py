"""Queries over customers' order histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import histories as H
from ..session import warehouse_root
from ..sources.store import TableStore
from .context import open_star


def customer_segment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """From which to which order each customer held each pair of segments; stored as a table."""
    star = open_star(spark, source_dir)
    store = TableStore(spark, warehouse_root(spark, source_dir, "histories"))
    store.publish("customer_segment_history", H.segment_history(star.staged_orders, star.fact_orders))
    return store.read("customer_segment_history")


def product_first_buys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ranked by the customers who have them in their first order and buy them again."""
    store = TableStore(spark, warehouse_root(spark, source_dir, "histories"))
    store.publish("first_buys", H.first_buys(open_star(spark, source_dir).fact_orders))
    return H.ranked_by_count(store.read("first_buys"), "returning_customers").select(
        "product_id", "first_customers", "returning_customers", "return_share", "rank")


def basket_growth_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of mean basket size between customers' first and latest five orders."""
    star = open_star(spark, source_dir)
    return H.basket_growth(star.fact_orders, star.dim_user)


def aisle_return_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many days pass until customers buy from an aisle again, open cases included."""
    star = open_star(spark, source_dir)
    return H.return_curves(star.staged_orders, star.fact_orders, star.dim_product, star.max_broadcast_rows,
                           star.row_counts.get("dim_product"))


def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences in which many customers take up products, one order after another."""
    return H.uptake_sequences(open_star(spark, source_dir).fact_orders)
