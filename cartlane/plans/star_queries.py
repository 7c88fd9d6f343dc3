"""Named queries over the star build and its inputs.

Each function takes a session and the folder of raw order files and returns
a DataFrame. The four ``build_`` queries of star tables also publish them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import star as S
from .context import derived_star, open_star
from .warehouse import write_star_table


def build_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time dimension: observed (hour, weekday) pairs with key and labels."""
    return write_star_table(spark, source_dir, "dim_time")


def build_order_time_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged order with a known hour and weekday, mapped to its time row."""
    return open_star(spark, source_dir).order_time_map


def build_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line fact."""
    return write_star_table(spark, source_dir, "fact_orders")


def build_dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with gap statistics and both segments."""
    return write_star_table(spark, source_dir, "dim_user")


def build_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with their aisle and department names."""
    return write_star_table(spark, source_dir, "dim_product")


def order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every known gap between a customer's consecutive orders."""
    return S.order_gaps(derived_star(spark, source_dir).staged_orders)


def user_orders(spark: SparkSession, source_dir: str, user_id: int = 14433) -> DataFrame:
    """All staged orders of one customer (spot check)."""
    return S.user_orders(derived_star(spark, source_dir).staged_orders, user_id)


def user_fact_lines(spark: SparkSession, source_dir: str, user_id: int = 14433) -> DataFrame:
    """All fact lines of one customer (spot check)."""
    return S.user_fact_lines(open_star(spark, source_dir).fact_orders, user_id)


def time_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (hour, weekday) pairs of the raw orders, sorted NULL first."""
    return S.time_pairs(derived_star(spark, source_dir).raw["shop_orders"])


def user_reorder_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines and reordered lines per customer."""
    return S.user_reorder_stats(open_star(spark, source_dir).fact_orders)


def user_gap_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, exact mean, minimum and maximum of each customer's known gaps."""
    return S.user_gap_stats(derived_star(spark, source_dir).staged_orders)


def all_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prior and train lines stacked, every row kept."""
    return derived_star(spark, source_dir).lines


def first_orders_by_id(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` staged orders by order id."""
    return S.first_by(derived_star(spark, source_dir).staged_orders, ["order_id"], n)


def least_frequent_users(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` customers with the longest truncated mean gap."""
    return S.least_frequent_users(open_star(spark, source_dir).dim_user, n)


def preview_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the raw orders, as stored."""
    return S.preview(derived_star(spark, source_dir).raw["shop_orders"], n)
