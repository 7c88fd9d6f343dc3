"""Customers' order histories: segments over time, first and later purchases, basket growth
and the time until customers come back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import frequency_category, reorder_category
from ..session import shared_dir
from .joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, join_dimension
from .mining import min_count
from .sequences import count_followers
from .star import GAP


def known_history(df: DataFrame) -> DataFrame:
    """Rows with a customer and an order number."""
    return df.where(F.col("user_id").isNotNull() & F.col("order_number").isNotNull())


def segment_history(staged_orders: DataFrame, fact: DataFrame) -> DataFrame:
    """From which to which order number each customer kept one pair of segments.

    After each order the customer's gaps, lines and reorders so far give the segments that
    ``dim_user`` would give. A state begins once a gap and a line are known; equal states in
    a row are one period. ``valid_to`` is the start of the next period, NULL in the last.

    Gaps and lines are first summed per order number, so one row per customer and number
    reaches the running sums.
    """
    gaps = known_history(staged_orders).groupBy("user_id", "order_number").agg(
        F.count(GAP).alias("gap_orders"), F.sum(F.col(GAP).cast("long")).alias("gap_sum"),
        F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_reordered"))
    lines = known_history(fact).groupBy("user_id", "order_number").agg(
        F.lit(0).cast("long").alias("gap_orders"), F.lit(0).cast("long").alias("gap_sum"),
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("reordered")).alias("n_reordered"))
    sums = ["gap_orders", "gap_sum", "n_lines", "n_reordered"]
    per_number = gaps.unionByName(lines).groupBy("user_id", "order_number").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))
    by_number = Window.partitionBy("user_id").orderBy("order_number")
    so_far = per_number.select("user_id", "order_number", *(
        F.sum(c).over(by_number.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in sums))
    states = so_far.where((F.col("gap_orders") > 0) & (F.col("n_lines") > 0)).select(
        "user_id", "order_number", frequency_category("gap_sum", "gap_orders").alias("frequency_category"),
        reorder_category("n_reordered", "n_lines").alias("reorder_category"))
    state = F.struct("frequency_category", "reorder_category")
    changes = states.withColumn("__before", F.lag(state).over(by_number)).where(
        F.col("__before").isNull() | (F.col("__before") != state))
    return changes.select("user_id", F.col("order_number").alias("valid_from"),
                          F.lead("order_number").over(by_number).alias("valid_to"),
                          "frequency_category", "reorder_category")


def first_buys(fact: DataFrame) -> DataFrame:
    """Per product: customers with it in their first order, and those who buy it again later.

    One row per customer and product carries whether it was in the first order and in a later one.
    """
    orders = known_history(fact).select("user_id", "product_id", F.struct("order_number", "order_id").alias("placed"))
    first = F.min("placed").over(Window.partitionBy("user_id"))
    pairs = (orders.withColumn("first", F.col("placed") == first).groupBy("user_id", "product_id")
             .agg(F.bool_or("first").alias("in_first"), F.bool_or(~F.col("first")).alias("later")))
    counts = pairs.where("in_first").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("first_customers"), F.count_if("later").alias("returning_customers"))
    return counts.withColumn("return_share", F.col("returning_customers") / F.col("first_customers"))


def ranked_by_count(df: DataFrame, count: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a larger ``count``.

    Ranks are found on the distinct counts, so the rows themselves are never sorted as a whole.
    """
    sizes = df.groupBy(count).agg(F.count(F.lit(1)).alias("__rows"))
    above = Window.orderBy(F.desc(count)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select(count, (F.coalesce(F.sum("__rows").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return join_dimension(df, ranks, count)


def basket_growth(fact: DataFrame, dim_user: DataFrame, orders: int = 5) -> DataFrame:
    """Mean basket size of customers' latest orders less that of their first, per frequency segment.

    With fewer than twice ``orders`` baskets, a customer's first and latest sets overlap.
    """
    baskets = known_history(fact).groupBy("user_id", "order_number", "order_id").agg(F.count(F.lit(1)).alias("n_lines"))
    up = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    down = Window.partitionBy("user_id").orderBy(F.desc("order_number"), F.desc("order_id"))
    placed = baskets.select("user_id", "n_lines", (F.row_number().over(up) <= orders).alias("first"),
                            (F.row_number().over(down) <= orders).alias("latest"))
    users = placed.groupBy("user_id").agg(
        F.count_if("first").alias("n_orders"), F.sum(F.when(F.col("first"), F.col("n_lines"))).alias("first_lines"),
        F.sum(F.when(F.col("latest"), F.col("n_lines"))).alias("latest_lines"))
    return (users.join(dim_user.select("user_id", "frequency_category"), "user_id").groupBy("frequency_category")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("n_orders").alias("order_count"),
                 F.sum("first_lines").alias("first_lines"), F.sum("latest_lines").alias("latest_lines"))
            .withColumn("size_change", (F.col("latest_lines") - F.col("first_lines")) / F.col("order_count")))


def return_curves(staged_orders: DataFrame, fact: DataFrame, dim_product: DataFrame,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, product_rows: int | None = None) -> DataFrame:
    """Share of aisle visits without a return, by days since the visit (Kaplan-Meier).

    A visit is an order with a product of the aisle. It ends with the customer's next visit
    to that aisle; without one it is an open case that lasts to their last order with any
    product. Returns per aisle and number of days with a return: ``at_risk`` (visits that
    last at least so long), ``returned`` (after exactly so long) and ``share_away``.

    Visits are counted per aisle and length before the curves are formed, so a curve is
    computed from one row per day.
    """
    by_order = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    days = known_history(staged_orders).select("user_id", "order_id", "order_number", F.sum(
        F.greatest(F.coalesce(F.col(GAP), F.lit(0)), F.lit(0)).cast("long")).over(
            by_order.rowsBetween(Window.unboundedPreceding, 0)).alias("day"))
    aisles = join_dimension(fact.select("order_id", "product_id"), dim_product.select("product_id", "aisle_id"),
                            "product_id", "left", max_broadcast_rows, dim_rows=product_rows)
    # An order without a known aisle keeps a row with a NULL one: it still counts as the last order.
    per_order = aisles.select("order_id", "aisle_id").distinct().join(days, "order_id")
    last = F.max("day").over(Window.partitionBy("user_id"))
    visit = Window.partitionBy("user_id", "aisle_id").orderBy("order_number", "order_id")
    visits = (per_order.select("user_id", "aisle_id", "order_number", "order_id", "day", last.alias("last_day"))
              .withColumn("next_day", F.lead("day").over(visit)).where(F.col("aisle_id").isNotNull()))
    lengths = visits.groupBy("aisle_id", (F.coalesce("next_day", "last_day") - F.col("day")).alias("days")).agg(
        F.count(F.lit(1)).alias("visits"), F.count("next_day").alias("returned"))
    longer = Window.partitionBy("aisle_id").orderBy(F.desc("days"))
    curve = lengths.select("aisle_id", "days", F.sum("visits").over(longer).alias("at_risk"), "returned").where("returned > 0")
    so_far = Window.partitionBy("aisle_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    staying = F.collect_list(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return curve.withColumn("share_away", F.aggregate(staying, F.lit(1.0), lambda product, share: product * share))


def uptake_sequences(fact: DataFrame, more_than: int = 50, min_support=0.01) -> DataFrame:
    """Sequences of products that many customers first bought one order after another.

    Only a customer's first purchase of each product counts, and products first bought in
    the same order do not follow each other. Returns ``products``, ``customers`` who follow
    the sequence (more than ``more_than``, and at least ``min_support`` of all) and
    ``support``. Sequences may have any length from two.

    Sequences grow by one product at a time. A longer one is tried only if it is frequent
    without its first, its last and its last but one product. Customers are kept as one row
    each, and what they follow is counted on the way, never stored.
    """
    shared_dir(fact.sparkSession)
    bought = known_history(fact).where(F.col("product_id").isNotNull())
    customers = bought.select("user_id").distinct().count()
    least = max(more_than + 1, min_count(min_support, customers))

    def frequent(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least).checkpoint()

    products = frequent(bought.select("user_id", "product_id").distinct(), "product_id").select("product_id")
    by_order = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    firsts = (join_dimension(bought, products, "product_id", "left_semi")
              .select("user_id", "product_id", F.dense_rank().over(by_order).alias("place"))
              .groupBy("user_id", "product_id").agg(F.min("place").alias("place")))
    histories = (firsts.groupBy("user_id", "place").agg(F.collect_list("product_id").alias("products"))
                 .groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("place", "products")))["products"].alias("baskets"))
                 .select("baskets").checkpoint())
    later = F.flatten(F.slice("baskets", F.col("at") + 2, F.size("baskets")))
    steps = (histories.select("baskets", F.posexplode("baskets").alias("at", "basket")).select("basket", later.alias("later"))
             .select("later", F.explode("basket").alias("start")).select("start", F.explode("later").alias("next")))
    # A sequence's start is it without its last product, its rest is it without its first.
    found = [frequent(steps, "start", "next").select(
        F.monotonically_increasing_id().alias("id"), F.array("start", "next").alias("products"),
        "start", F.col("next").alias("rest"), "next", "customers").checkpoint()]
    while not found[-1].isEmpty():
        known = found[-1]
        ends = known.select(F.col("start").alias("rest"), F.col("id").alias("new_rest"), F.col("next").alias("new_next"))
        tried = (known.drop("next").join(ends, "rest").withColumnRenamed("new_next", "next")
                 .join(broadcast_if_small(known.select("start", "next")), ["start", "next"], "left_semi")
                 .select(F.monotonically_increasing_id().alias("new_id"), F.concat("products", F.array("next")).alias("products"),
                         F.col("id").alias("start"), F.col("new_rest").alias("rest"), "next")
                 .withColumnRenamed("new_id", "id").checkpoint())
        found.append(tried.join(count_followers(histories, tried, least), "id").select(known.columns).checkpoint())
    counted = reduce(DataFrame.unionByName, found)
    return counted.select("products", "customers", (F.col("customers") / F.lit(max(customers, 1))).alias("support"))
