"""Star-schema build: staged orders, the time dimension, the order-line fact,
the customer dimension and the flattened product dimension.

Partitioning plan. Orders and lines meet in one join by ``order_id``, and the
per-(order, product) dedupe runs inside the join's partitions without another
exchange. Customer statistics are aggregated per ``user_id``
on both sides before they are joined. Small lookup tables (time rows, aisles,
departments) are broadcast after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import (
    day_name,
    frequency_category,
    part_of_day,
    percent_reordered,
    reorder_category,
    trunc_div,
)
from ..sources.schemas import DIM_USER_COLUMNS, FACT_COLUMNS, ORDER_COLUMNS
from .joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

HOUR, DOW, GAP = "order_hour_of_day", "order_dow", "days_since_prior_order"

#: Why a raw order line is kept out of the fact, in the order the rules apply.
REJECT_REASONS = ("null_product", "unknown_order", "no_time", "repeated_pair")


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with identical repeated rows kept once.

    Rows sharing an ``order_id`` are copies, so the dedupe is clustered by
    ``order_id``: its output already has the partitioning that the later
    line-to-order join needs.
    """
    return raw_orders.repartition("order_id").dropDuplicates()


def all_order_lines(prior: DataFrame, train: DataFrame, source: bool = False) -> DataFrame:
    """Prior lines followed by train lines, every row kept.

    ``reordered`` becomes a boolean (1 true, 0 false, NULL NULL). With
    ``source=True`` a ``source`` column names the table of each row.
    """
    def typed(df: DataFrame, name: str) -> DataFrame:
        cols = [F.col("order_id"), F.col("product_id"), F.col("add_to_cart_order"),
                F.col("reordered").cast("boolean").alias("reordered")]
        if source:
            cols = [F.lit(name).alias("source")] + cols + [
                F.col("reordered").alias("reordered_raw")]
        return df.select(cols)
    return typed(prior, "prior").unionByName(typed(train, "train"))


def order_lines(lines: DataFrame, source: str) -> DataFrame:
    """One raw line table in the staged line layout, tagged with ``source``."""
    return lines.select(F.lit(source).alias("source"), "order_id", "product_id",
                        "add_to_cart_order", F.col("reordered").cast("boolean").alias("reordered"),
                        F.col("reordered").alias("reordered_raw"))


def time_pairs(orders: DataFrame) -> DataFrame:
    """Distinct (hour, weekday) pairs, NULL and out-of-range values included, sorted."""
    return (orders.select(HOUR, DOW).distinct()
            .orderBy(F.col(HOUR).asc_nulls_first(), F.col(DOW).asc_nulls_first()))


def dim_time(orders: DataFrame) -> DataFrame:
    """One row per observed (hour, weekday) pair with a surrogate key and labels.

    ``time_id`` numbers the pairs from 1 in ascending (hour, weekday) order,
    NULL first. The numbering window has no partition key; it runs over the
    distinct pairs only, a few hundred rows at most.
    """
    pairs = orders.select(HOUR, DOW).distinct()
    order = Window.orderBy(F.col(HOUR).asc_nulls_first(), F.col(DOW).asc_nulls_first())
    return pairs.select(
        F.row_number().over(order).cast("int").alias("time_id"),
        HOUR, DOW,
        part_of_day(HOUR).alias("part_of_day_category"),
        day_name(DOW).alias("day_of_week_name"))


def order_time_map(staged_orders: DataFrame, dim_time_df: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``(order_id, time_id)`` for every order whose hour and weekday are both known.

    The equi-join drops orders with a NULL hour or weekday; out-of-range
    values still match their own time row.
    """
    return orders_with_time(staged_orders, dim_time_df, max_broadcast_rows).where(
        F.col("time_id").isNotNull()).select("order_id", "time_id")


def orders_with_time(staged_orders: DataFrame, dim_time_df: DataFrame,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                     time_rows: int | None = None) -> DataFrame:
    """Staged orders with their ``time_id`` attached (NULL when hour or weekday is NULL).

    The time rows are broadcast, so the orders keep their ``order_id``
    partitioning.
    """
    times = broadcast_if_small(dim_time_df.select(HOUR, DOW, "time_id"), max_broadcast_rows,
                               time_rows)
    return staged_orders.join(times, [HOUR, DOW], "left")


def classify_lines(lines: DataFrame, orders_time: DataFrame) -> DataFrame:
    """Attach each raw line's order attributes and the reason it is rejected.

    ``reason`` is NULL for a kept line, otherwise the first that applies:
    ``null_product``, ``unknown_order``, ``no_time`` or ``repeated_pair`` (a
    further row of an (order, product) pair; the kept row has the smallest
    ``add_to_cart_order``, NULL last). The line side is shuffled once, by
    ``order_id``; ranking inside a pair reuses that partitioning.
    """
    orders = orders_time.select(
        "order_id", "user_id", "order_number", GAP, "time_id",
        F.lit(True).alias("__order_found"))
    joined = lines.join(orders, "order_id", "left")
    pair = Window.partitionBy("order_id", "product_id").orderBy(
        F.col("add_to_cart_order").asc_nulls_last(), F.col("reordered").asc_nulls_last())
    base = (F.when(F.col("product_id").isNull(), "null_product")
            .when(F.col("__order_found").isNull(), "unknown_order")
            .when(F.col("time_id").isNull(), "no_time"))
    ranked = joined.withColumn(
        "__rank", F.when(base.isNull(), F.row_number().over(pair)))
    return ranked.withColumn(
        "reason", F.coalesce(base, F.when(F.col("__rank") > 1, "repeated_pair"))
    ).drop("__rank", "__order_found")


def fact_orders(lines: DataFrame, orders_time: DataFrame) -> DataFrame:
    """The order-line fact: one row per distinct (order_id, product_id).

    A line is kept when its product is known (non-NULL), its order is staged
    and the order has a time row; of a repeated pair the row with the
    smallest ``add_to_cart_order`` (NULL last) stays. Products missing from
    the catalogue stay in.
    """
    return classify_lines(lines, orders_time).where(F.col("reason").isNull()).select(
        FACT_COLUMNS)


def quarantined_lines(lines: DataFrame, orders_time: DataFrame) -> DataFrame:
    """Raw lines kept out of the fact, with the reason."""
    return classify_lines(lines, orders_time).where(F.col("reason").isNotNull())


def order_gaps(staged_orders: DataFrame) -> DataFrame:
    """``(user_id, days_since_prior_order)`` for every order with a known gap."""
    return staged_orders.where(F.col(GAP).isNotNull()).select("user_id", GAP)


def user_gap_sums(staged_orders: DataFrame) -> DataFrame:
    """Additive gap statistics per user: count, sum, min and max of known gaps."""
    return (order_gaps(staged_orders).groupBy("user_id").agg(
        F.count("*").alias("gap_orders"),
        F.sum(F.col(GAP).cast("long")).alias("gap_sum"),
        F.min(GAP).alias("min_days"),
        F.max(GAP).alias("max_days")))


def user_gap_stats(staged_orders: DataFrame) -> DataFrame:
    """Per user with a known gap: gap_orders, exact mean avg_gap, min_days, max_days."""
    sums = user_gap_sums(staged_orders)
    return sums.select("user_id", "gap_orders",
                       (F.col("gap_sum") / F.col("gap_orders")).cast("double").alias("avg_gap"),
                       "min_days", "max_days")


def user_reorder_stats(fact: DataFrame) -> DataFrame:
    """Per user with lines: total_products (lines) and reordered_products (true flags)."""
    return fact.groupBy("user_id").agg(
        F.count("*").alias("total_products"),
        F.count_if(F.col("reordered")).alias("reordered_products"))


def dim_user_from_stats(gaps: DataFrame, reorders: DataFrame) -> DataFrame:
    """Customer dimension from per-user gap sums and reorder counts.

    Users need both a known gap and a fact line (inner join).
    """
    joined = gaps.join(reorders, "user_id")
    return joined.select(
        "user_id",
        F.col("gap_orders").cast("long").alias("total_orders"),
        trunc_div("gap_sum", "gap_orders").cast("int").alias("avg_days_between_orders"),
        "min_days", "max_days",
        frequency_category("gap_sum", "gap_orders").alias("frequency_category"),
        percent_reordered("reordered_products", "total_products").alias("percent_reordered"),
        reorder_category("reordered_products", "total_products").alias("reorder_category"),
    ).select(DIM_USER_COLUMNS)


def dim_user(staged_orders: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per repeat customer with gap statistics and both segments.

    ``total_orders`` counts orders with a known gap (first orders excluded);
    ``avg_days_between_orders`` is the mean gap truncated toward zero, while
    the frequency segment uses the exact mean. Both sides are aggregated per
    user before the join.
    """
    return dim_user_from_stats(user_gap_sums(staged_orders), user_reorder_stats(fact))


def dim_product(products: DataFrame, aisles: DataFrame, departments: DataFrame,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Products with their aisle and department names; orphans are left out.

    Text is kept exactly as stored. The department comes from the product's
    own ``department_id``.
    """
    a = broadcast_if_small(aisles.where(F.col("aisle_id").isNotNull()), max_broadcast_rows)
    d = broadcast_if_small(departments.where(F.col("department_id").isNotNull()),
                           max_broadcast_rows)
    return (products.join(a, "aisle_id").join(d, "department_id")
            .select("product_id", "product_name", "aisle_id", "aisle",
                    "department_id", "department"))


def user_orders(staged_orders: DataFrame, user_id: int = 14433) -> DataFrame:
    """All staged orders of one customer."""
    return staged_orders.where(F.col("user_id") == user_id).select(ORDER_COLUMNS)


def user_fact_lines(fact: DataFrame, user_id: int = 14433) -> DataFrame:
    """All fact lines of one customer."""
    return fact.where(F.col("user_id") == user_id).select(FACT_COLUMNS)


def least_frequent_users(dim_user_df: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` customers with the longest truncated mean gap, ties by user_id."""
    return dim_user_df.orderBy(F.desc("avg_days_between_orders"), "user_id").limit(n)


def first_by(df: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``keys`` (a top-k, not a full sort)."""
    return df.orderBy(*keys).limit(n)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


class Star:
    """The four star tables (and the staged orders) built lazily from raw tables."""

    def __init__(self, raw, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 orders_staged: bool = False, tables: dict[str, DataFrame] | None = None,
                 row_counts: dict[str, int] | None = None):
        self.raw = raw
        self.max_broadcast_rows = max_broadcast_rows
        self.orders_staged = orders_staged
        #: Exact row counts of stored tables, when known (used for broadcast checks).
        self.row_counts = dict(row_counts or {})
        self._cache: dict[str, DataFrame] = dict(tables or {})

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def staged_orders(self) -> DataFrame:
        return self._get("staged_orders", lambda: self.raw["shop_orders"] if self.orders_staged
                         else stage_orders(self.raw["shop_orders"]))

    @property
    def lines(self) -> DataFrame:
        return self._get("lines", lambda: all_order_lines(
            self.raw["order_products_prior"], self.raw["order_products_train"]))

    @property
    def dim_time(self) -> DataFrame:
        # Removing repeated orders does not change the set of (hour, weekday)
        # pairs, so the pairs come straight from the raw orders, where they
        # reduce map-side before any shuffle.
        return self._get("dim_time", lambda: dim_time(self.raw["shop_orders"]))

    @property
    def orders_with_time(self) -> DataFrame:
        return self._get("orders_with_time", lambda: orders_with_time(
            self.staged_orders, self.dim_time, self.max_broadcast_rows,
            self.row_counts.get("dim_time")))

    @property
    def order_time_map(self) -> DataFrame:
        return self._get("order_time_map", lambda: self.orders_with_time.where(
            F.col("time_id").isNotNull()).select("order_id", "time_id"))

    @property
    def fact_orders(self) -> DataFrame:
        return self._get("fact_orders", lambda: fact_orders(self.lines, self.orders_with_time))

    @property
    def dim_user(self) -> DataFrame:
        return self._get("dim_user", lambda: dim_user(self.staged_orders, self.fact_orders))

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: dim_product(
            self.raw["products"], self.raw["aisles"], self.raw["departments"],
            self.max_broadcast_rows))

    def tables(self) -> dict[str, DataFrame]:
        return {"fact_orders": self.fact_orders, "dim_time": self.dim_time,
                "dim_user": self.dim_user, "dim_product": self.dim_product}
