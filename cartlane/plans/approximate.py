"""Approximate answers over the star: distinct customers per aisle, heavy-hitter
products, basket-size quantiles and the median gap per frequency segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sketches as K
from ..operators import star as S
from .context import open_cube, open_star


def approx_distinct_users_by_aisle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per aisle member (HyperLogLog++, 1% rsd).

    With a customer dimension small enough to broadcast, lines are sketched
    directly; otherwise they are first reduced to (user, aisle) pairs before
    they meet the customers. Only one small sketch per aisle and partition
    reaches the final aggregate.
    """
    return distinct_users_by_aisle(open_cube(spark, source_dir))


def distinct_users_by_aisle(cube) -> DataFrame:
    """Estimated distinct customers per aisle over the cube lines of ``cube``."""
    if cube.users_fit_broadcast():
        pairs = cube.lines.where(F.col("aisle").isNotNull())
    else:
        pairs = (cube.product_time_lines.where(F.col("aisle").isNotNull())
                 .select("user_id", "aisle").distinct()
                 .join(cube.star.dim_user.select("user_id"), "user_id", "left_semi"))
    return K.approx_distinct(pairs, ["aisle"], "user_id", "users_estimate")


def approx_top_products(spark: SparkSession, source_dir: str, min_share: float = 0.01
                        ) -> DataFrame:
    """Products holding at least 1% of all fact lines, with their line counts."""
    fact = open_star(spark, source_dir).fact_orders
    return K.heavy_hitters(fact, "product_id", min_share, fact.count())


def approx_basket_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lines per order."""
    sizes = open_star(spark, source_dir).fact_orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines_per_order"))
    return K.approx_quantiles(sizes, "lines_per_order", [0.5, 0.9, 0.99], "lines_per_order")


def approx_gap_median_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median gap and exact gap count per frequency segment."""
    star = open_star(spark, source_dir)
    gaps = S.order_gaps(star.staged_orders).join(
        star.dim_user.select("user_id", "frequency_category"), "user_id")
    return gaps.groupBy("frequency_category").agg(
        F.percentile_approx("days_since_prior_order", 0.5, K.QUANTILE_ACCURACY)
        .cast("int").alias("median_gap"),
        F.count(F.lit(1)).alias("gaps"))
