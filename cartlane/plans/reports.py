"""Cube reports over the star built from a folder of raw order files.

The four classic reports are: order lines per frequency segment; department
by part of day for loyal customers; the ten busiest (aisle, time slot) pairs
split by frequency segment; and time slot by frequency segment. The loyalty
basket report gives lines per order for each reorder segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import DAY_PART_NAMES, FREQUENCY_SEGMENTS
from ..operators.cube import Cube
from ..session import warehouse_root
from ..sources.store import TableStore
from .context import derived_star, open_cube

CUBE_SUMMARY_ATTRIBUTES = ["frequency_category", "reorder_category",
                           "part_of_day_category", "department"]


def lines_by_frequency_report(cube: Cube) -> DataFrame:
    """Line count per frequency segment; every segment member has a row."""
    return cube.by_members("frequency_category", ["line_count"])


def department_by_daypart_report(cube: Cube, reorder_category: str = "loyal",
                                 measure_name: str = "line_count") -> DataFrame:
    """Departments by part of day for one reorder segment (empty cells NULL).

    The measure defaults to line counts, read as product consumption.
    """
    return cube.pivot("department", "part_of_day_category", measure_name,
                      list(DAY_PART_NAMES), reorder_category=reorder_category)


def top_aisle_slots_report(cube: Cube, n: int = 10) -> DataFrame:
    """The ``n`` busiest (aisle, time slot) pairs overall, split by frequency segment.

    One global ranking by total lines (ties by aisle, then slot), not a
    ranking per segment.
    """
    keys = ["aisle", "time_slot_label"]
    split = cube.cells([*keys, "frequency_category"], ["line_count"]).where(
        F.col("aisle").isNotNull() & F.col("time_slot_label").isNotNull())
    cells = split.groupBy(*keys).agg(
        F.sum("line_count").cast("long").alias("line_count"),
        *[F.sum(F.when(F.col("frequency_category") == s, F.col("line_count")))
          .cast("long").alias(s) for s in FREQUENCY_SEGMENTS])
    top = cells.orderBy(F.desc("line_count"), *keys).limit(n)
    return top.select(*keys, "line_count",
                      *[F.nullif(F.col(s), F.lit(0)).alias(s) for s in FREQUENCY_SEGMENTS])


def slot_by_frequency_report(cube: Cube) -> DataFrame:
    """Time slots by frequency segment (empty cells NULL), every slot member kept."""
    return cube.pivot("time_slot_label", "frequency_category", "line_count",
                      list(FREQUENCY_SEGMENTS))


def avg_basket_by_loyalty_report(cube: Cube) -> DataFrame:
    """Lines, distinct orders and lines per order for each reorder segment."""
    cells = cube.by_members("reorder_category", ["line_count", "order_count"])
    return cells.withColumn(
        "avg_lines_per_order",
        (F.col("line_count").cast("double") / F.col("order_count").cast("double")))


def aisle_slot_ranking_report(cube: Cube) -> DataFrame:
    """Every non-empty (aisle, time slot) pair with its global rank by line count."""
    return cube.ranked(["aisle", "time_slot_label"], "line_count").select(
        "aisle", "time_slot_label", "line_count", "position")


def product_hierarchy_report(cube: Cube) -> DataFrame:
    """Line counts by department, aisle and product name with subtotals and a total."""
    return cube.drill(["department", "aisle", "product_name"], ["line_count"])


def cube_summary_report(cube: Cube, attrs: list[str] | None = None) -> DataFrame:
    """Line and order counts for every subset of the summary attributes."""
    return cube.summarize(attrs or CUBE_SUMMARY_ATTRIBUTES)


def segment_matrix_report(cube: Cube) -> DataFrame:
    """Customers and lines for each (frequency, reorder) segment pair held by a customer."""
    keys = ["frequency_category", "reorder_category"]
    users = cube.star.dim_user.groupBy(*keys).agg(F.count(F.lit(1)).alias("users"))
    lines = cube.cells(keys, ["line_count"])
    joined = users.join(lines, [users[k].eqNullSafe(lines[k]) for k in keys], "left")
    return joined.select(*[users[k] for k in keys], "users",
                         F.coalesce(lines["line_count"], F.lit(0)).alias("line_count"))


def weekday_hour_report(cube: Cube) -> DataFrame:
    """Lines and distinct orders per (weekday, hour) with at least one cube line."""
    return cube.cells(["order_dow", "order_hour_of_day"], ["line_count", "order_count"])


def department_reorder_report(cube: Cube) -> DataFrame:
    """Lines, reordered lines and their share per department member."""
    cells = cube.by_members("department", ["line_count", "reordered_lines"])
    return cells.select(
        "department",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("reordered_lines", F.lit(0)).alias("reordered_lines"),
        F.when(F.coalesce("line_count", F.lit(0)) > 0,
               F.col("reordered_lines").cast("double") / F.col("line_count").cast("double"))
        .alias("reorder_rate"))


def cube_members_report(cube: Cube) -> DataFrame:
    """Every member of every cube attribute, as (attribute, member)."""
    attrs = ["frequency_category", "reorder_category", "part_of_day_category",
             "time_slot_label", "department", "aisle"]
    parts = [cube.members(a).select(F.lit(a).alias("attribute"),
                                    F.col(a).cast("string").alias("member")) for a in attrs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- named queries over a folder of raw files ------------------------------

def lines_by_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines bought by each customer frequency segment."""
    return lines_by_frequency_report(open_cube(spark, source_dir))


def department_by_daypart_loyal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines by department and part of day, loyal customers only."""
    return department_by_daypart_report(open_cube(spark, source_dir))


def top_aisle_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest (aisle, time slot) pairs, split by frequency segment."""
    return top_aisle_slots_report(open_cube(spark, source_dir))


def slot_by_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines by time slot and frequency segment."""
    return slot_by_frequency_report(open_cube(spark, source_dir))


def avg_basket_by_loyalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average basket size per loyalty profile."""
    return avg_basket_by_loyalty_report(open_cube(spark, source_dir))


def aisle_slot_line_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All non-empty (aisle, time slot) pairs, globally ranked."""
    return aisle_slot_ranking_report(open_cube(spark, source_dir))


def product_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts down the product hierarchy with subtotals."""
    return product_hierarchy_report(open_cube(spark, source_dir))


def segment_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and lines per (frequency, reorder) segment pair."""
    return segment_matrix_report(open_cube(spark, source_dir))


def weekday_hour_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly demand grid: lines and orders per weekday and hour."""
    return weekday_hour_report(open_cube(spark, source_dir))


def department_reorder_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of lines that are reorders, per department."""
    return department_reorder_report(open_cube(spark, source_dir))


def cube_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of every cube attribute."""
    return cube_members_report(open_cube(spark, source_dir))


def cube_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored aggregates for every combination of four cube attributes."""
    store = TableStore(spark, warehouse_root(spark, source_dir, "cube"))
    store.publish("cube_summaries", cube_summary_report(open_cube(spark, source_dir)))
    return store.read("cube_summaries")


#: The stored reports of the reporting job.
REFRESHED_REPORTS = {
    "lines_by_frequency": lines_by_frequency_report,
    "department_by_daypart_loyal": department_by_daypart_report,
    "top_aisle_slots": top_aisle_slots_report,
    "slot_by_frequency": slot_by_frequency_report,
    "avg_basket_by_loyalty": avg_basket_by_loyalty_report,
}


def refresh_reports(cube: Cube, store: TableStore) -> dict[str, int]:
    """Recompute the stored reports over ``cube`` and replace them together."""
    pending = [store.stage(f"reports/{name}", build(cube))
               for name, build in REFRESHED_REPORTS.items()]
    store.commit(*pending)
    return {p.name.split("/", 1)[1]: p.row_count for p in pending}


def cube_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """After a warehouse build, recompute and store the five reports; rows per report."""
    from . import warehouse
    store = warehouse.ensure_warehouse(spark, source_dir)
    counts = refresh_reports(Cube(warehouse.published_star(spark, store)), store)
    return spark.createDataFrame(list(counts.items()), "report_name string, row_count bigint")


def reorder_curve(cube: Cube, column: str) -> DataFrame:
    """Lines, reordered lines and reorder share per value of a fact column.

    Cube lines are reduced per (user, value) before the customer check, so
    only those partial counts meet the customer dimension.
    """
    partial = cube.product_time_lines.groupBy("user_id", column).agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(F.col("reordered")).alias("__r"))
    kept = partial.join(cube.star.dim_user.select("user_id"), "user_id", "left_semi")
    return kept.groupBy(column).agg(
        F.sum("__n").cast("long").alias("line_count"),
        F.sum("__r").cast("long").alias("reordered_lines"),
        (F.sum("__r") / F.sum("__n")).cast("double").alias("reorder_rate"))


def reorder_rate_by_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of cube lines that are reorders, by days since the customer's previous order.

    Shows whether customers who come back sooner buy more of the same.
    """
    return reorder_curve(open_cube(spark, source_dir), "days_since_prior_order")


def reorder_rate_by_cart_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of cube lines that are reorders, by position in the basket.

    Shows whether familiar products go into the cart first.
    """
    return reorder_curve(open_cube(spark, source_dir), "add_to_cart_order")


def gap_trend_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known gaps and their mean by order number, within each frequency segment.

    Shows whether customers order more often as their history grows. The
    customer dimension is broadcast when its recorded size allows; otherwise
    the join shuffles by user, whose groups are bounded by one history.
    """
    from ..operators.joins import broadcast_if_small
    star = open_cube(spark, source_dir).star
    gaps = star.staged_orders.where(F.col("days_since_prior_order").isNotNull())
    users = broadcast_if_small(star.dim_user.select("user_id", "frequency_category"),
                               known_rows=getattr(star, "row_counts", {}).get("dim_user"))
    return (gaps.join(users, "user_id")
            .groupBy("frequency_category", "order_number")
            .agg(F.count(F.lit(1)).alias("gaps"),
                 F.avg("days_since_prior_order").cast("double").alias("avg_gap")))


def basket_size_by_daypart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, distinct orders and lines per order for each part of the day member.

    Shows whether baskets placed in the evening are bigger than morning ones.
    """
    cube = open_cube(spark, source_dir)
    cells = cube.by_members("part_of_day_category", ["line_count", "order_count"])
    return cells.withColumn(
        "avg_lines_per_order",
        F.col("line_count").cast("double") / F.col("order_count").cast("double"))


def aisle_affinity_by_daypart(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more often than by chance two aisles share a basket, per part of the day.

    Pairs are formed within one basket, which holds each aisle once. Counts per
    aisle and per part of day are small and meet the pairs by broadcast.
    """
    lines = open_cube(spark, source_dir).product_time_lines.where(F.col("aisle").isNotNull())
    baskets = lines.groupBy("part_of_day_category", "order_id").agg(
        F.array_sort(F.collect_set("aisle")).alias("aisles")).checkpoint()
    part = "part_of_day_category"
    total = baskets.groupBy(part).agg(F.count(F.lit(1)).alias("baskets"))
    held = baskets.select(part, F.explode("aisles").alias("aisle")).groupBy(part, "aisle").agg(F.count(F.lit(1)).alias("held"))
    later = F.slice("aisles", F.col("at") + 2, F.size("aisles"))
    pairs = (baskets.select(part, "aisles", F.posexplode("aisles").alias("at", "aisle_a"))
             .select(part, "aisle_a", F.explode(later).alias("aisle_b"))
             .groupBy(part, "aisle_a", "aisle_b").agg(F.count(F.lit(1)).alias("shared_orders")))
    for side in "ab":
        pairs = pairs.join(held.select(part, F.col("aisle").alias(f"aisle_{side}"), F.col("held").alias(f"held_{side}")), [part, f"aisle_{side}"])
    return pairs.join(total, part).select(
        part, "aisle_a", "aisle_b", "shared_orders",
        ((F.col("shared_orders") * F.col("baskets")).cast("double") / (F.col("held_a") * F.col("held_b"))).alias("lift"))


def churn_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose last gap is more than two standard deviations above their mean gap.

    The condition is decided on whole numbers, from the count, sum and sum of
    squares of a customer's gaps, so rounding never moves a customer across it.
    """
    days = F.col("days_since_prior_order").cast("long")
    gaps = derived_star(spark, source_dir).staged_orders.where(F.col("user_id").isNotNull() & days.isNotNull())
    last = F.max(F.when(F.col("order_number").isNotNull(), F.struct("order_number", days.alias("days")))).getField("days")
    users = gaps.groupBy("user_id").agg(
        F.count(days).alias("n"), F.sum(days).alias("s"), F.sum(days * days).alias("q"), last.alias("last"))
    above, spread = F.expr("n * last - s"), F.expr("n * q - s * s")
    return users.where((above > 0) & (above * above > 4 * spread)).select(
        "user_id", F.col("last").cast("int").alias("last_gap"), (F.col("s") / F.col("n")).alias("avg_gap"),
        (F.sqrt(spread.cast("double")) / F.col("n")).alias("sd_gap"))
