"""Basket-mining jobs and named queries.

The classic job samples 10,000 orders (seed 42), keeps product names with
more than 50 sampled lines, mines itemsets with support >= 0.01, derives
rules with lift >= 1 and keeps the strong ones (support >= 0.01, confidence
>= 0.3, lift >= 1.2). Variants mine every order, departments or aisles
instead of product names, or each customer frequency segment on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mining as M
from ..operators.joins import join_dimension
from ..operators.star import Star
from ..session import shared_dir, warehouse_root
from ..sources.raw import RawTables
from ..sources.schemas import RAW_TABLES
from ..sources.store import TableStore
from .context import open_raw, open_star


@dataclass(frozen=True)
class MiningParams:
    """Parameters of a mining run (the classic job's values by default)."""
    sample_size: int | None = 10000
    seed: int = 42
    more_than: int | None = 50
    min_support: float = 0.01
    min_lift: float = 1
    strong: M.Thresholds = M.Thresholds()
    item: str = "product_name"


CLASSIC = MiningParams()
FULL_POPULATION = MiningParams(sample_size=None)


def item_lines(star: Star, item: str = "product_name") -> DataFrame:
    """``(order_id, item)`` for every fact line with a catalogue row."""
    return M.basket_lines(star.fact_orders, star.dim_product, item,
                          star.max_broadcast_rows, product_rows=star.row_counts.get("dim_product"))


@dataclass
class Prepared:
    lines: DataFrame
    sampled: DataFrame
    popular: DataFrame | None
    baskets: DataFrame


def prepare(lines: DataFrame, params: MiningParams) -> Prepared:
    """Sample, prune to popular items and build one item set per basket.

    The sample and the popular items are read several times, so they are saved first.
    """
    shared_dir(lines.sparkSession)
    sampled = M.sample_baskets(lines, params.sample_size, params.seed)
    if params.sample_size is not None:
        sampled = sampled.checkpoint()
    popular = (M.popular_items(sampled, params.more_than, params.item).checkpoint()
               if params.more_than is not None else None)
    baskets = M.basket_item_sets(sampled, popular, params.item)
    return Prepared(lines, sampled, popular, baskets)


def mine(lines: DataFrame, params: MiningParams = CLASSIC) -> M.MiningResult:
    """Run the whole pipeline on ``(order_id, item)`` lines."""
    p = prepare(lines, params)
    return M.mine_rules(p.baskets, params.min_support, params.min_lift, params.strong,
                        p.popular)


def lines_to_sample(raw: RawTables, params: MiningParams = CLASSIC) -> DataFrame:
    """Basket lines that hold every order of the sample, without a star over all orders.

    Orders are drawn in the sample's own order, twice as many as it needs, and only their lines
    are joined and ranked. More are drawn if too few of them turn out to have a basket line.
    """
    shared_dir(raw.spark)
    ids = raw["order_products_prior"].select("order_id").unionByName(raw["order_products_train"].select("order_id"))
    drawn = params.sample_size
    while True:
        drawn *= 2
        orders = M.sample_orders(ids, drawn, params.seed).checkpoint()
        kept = {t: raw[t].join(F.broadcast(orders), "order_id", "left_semi").checkpoint() if "order_id" in raw[t].columns else raw[t]
                for t in RAW_TABLES}
        lines = item_lines(Star(RawTables.from_frames(raw.spark, kept)), params.item).checkpoint()
        if orders.count() < drawn or lines.select("order_id").distinct().count() >= params.sample_size:
            return lines


# -- named queries ------------------------------------------------------------

def basket_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order id and product name of every fact line with a catalogue row."""
    return item_lines(open_star(spark, source_dir))


def sample_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10,000 orders chosen reproducibly from seed 42."""
    return M.sample_orders(lines_to_sample(open_raw(spark, source_dir)), CLASSIC.sample_size, CLASSIC.seed)


def popular_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names with more than 50 lines in the sampled baskets."""
    return prepare(lines_to_sample(open_raw(spark, source_dir)), CLASSIC).popular


def basket_item_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sorted set of popular product names per sampled basket."""
    return prepare(lines_to_sample(open_raw(spark, source_dir)), CLASSIC).baskets


def basket_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of baskets and of items of the mining input."""
    p = prepare(lines_to_sample(open_raw(spark, source_dir)), CLASSIC)
    return M.basket_shape(p.baskets, p.popular)


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every itemset with support >= 0.01 in the sampled baskets."""
    return mine(lines_to_sample(open_raw(spark, source_dir))).itemsets.select(M.ITEMSET_COLUMNS)


def top_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent itemsets."""
    return M.top_itemsets(frequent_itemsets(spark, source_dir), 10)


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rule from the frequent itemsets with lift >= 1."""
    return mine(lines_to_sample(open_raw(spark, source_dir))).rules.select(M.RULE_COLUMNS)


def strong_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules with support >= 0.01, confidence >= 0.3 and lift >= 1.2."""
    return mine(lines_to_sample(open_raw(spark, source_dir))).strong.select(M.RULE_COLUMNS)


def top_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten strong rules with the highest lift."""
    return M.top_rules(mine(lines_to_sample(open_raw(spark, source_dir))).strong, 10)


def labelled_top_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best rules as ``A, B → C`` labels with their lift; stored as a table."""
    store = TableStore(spark, warehouse_root(spark, source_dir, "mining"))
    labelled = M.labelled_top_rules(mine(lines_to_sample(open_raw(spark, source_dir))).strong, 5)
    store.publish("labelled_top_rules", labelled)
    return store.read("labelled_top_rules")


def product_name_line_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and distinct orders per product name over all basket lines."""
    return M.item_counts(basket_lines(spark, source_dir))


def basket_item_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per (order, product name) over all basket lines."""
    return M.basket_item_counts(basket_lines(spark, source_dir))


def _whole_population_rules(star: Star, item: str) -> DataFrame:
    params = MiningParams(sample_size=None, more_than=None, item=item)
    return mine(item_lines(star, item), params).strong.select(M.TOP_RULE_COLUMNS)


def department_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strong rules between departments over all orders."""
    return _whole_population_rules(open_star(spark, source_dir), "department")


def aisle_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strong rules between aisles over all orders."""
    return _whole_population_rules(open_star(spark, source_dir), "aisle")


def full_population_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strong product-name rules over every order; itemsets and rules stored as tables."""
    result = mine(basket_lines(spark, source_dir), FULL_POPULATION)
    store = TableStore(spark, warehouse_root(spark, source_dir, "mining-full"))
    store.commit(store.stage("frequent_itemsets", result.itemsets.select(M.ITEMSET_COLUMNS)),
                 store.stage("strong_rules", result.strong.select(M.RULE_COLUMNS)))
    return store.read("strong_rules").select(M.TOP_RULE_COLUMNS)


def rules_by_frequency_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strong product-name rules mined within each customer frequency segment.

    The segments are the members of the customer dimension (a handful); each
    is mined over all its orders with its own basket count.
    """
    star = open_star(spark, source_dir)
    fact = (star.fact_orders.select("order_id", "product_id", "user_id")
            .join(star.dim_user.select("user_id", "frequency_category"), "user_id"))
    products = star.dim_product.select("product_id", "product_name")
    tagged = join_dimension(fact.drop("user_id"), products, "product_id", "inner",
                            star.max_broadcast_rows,
                            dim_rows=star.row_counts.get("dim_product")).drop("product_id")
    tagged = tagged.checkpoint(eager=True)
    segments = [r[0] for r in tagged.select("frequency_category").distinct().collect()]
    out = None
    for segment in sorted(segments):
        seg_lines = tagged.where(F.col("frequency_category") == segment).drop("frequency_category")
        strong = mine(seg_lines, FULL_POPULATION).strong.select(
            F.lit(segment).alias("frequency_category"), *M.TOP_RULE_COLUMNS)
        out = strong if out is None else out.unionByName(strong)
    if out is None:
        return spark.createDataFrame(
            [], "frequency_category string, antecedents array<string>, "
                "consequents array<string>, support double, confidence double, lift double, "
                "leverage double")
    return out


def basket_rule_mining(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole classic mining job; stores itemsets, rules and the labelled top five."""
    result = mine(lines_to_sample(open_raw(spark, source_dir)), CLASSIC)
    store = TableStore(spark, warehouse_root(spark, source_dir, "mining"))
    strong = store.stage("strong_rules", result.strong.select(M.RULE_COLUMNS))
    labelled = M.labelled_top_rules(store.read_pending(strong), 5)
    store.commit(store.stage("frequent_itemsets", result.itemsets.select(M.ITEMSET_COLUMNS)),
                 strong, store.stage("labelled_top_rules", labelled))
    return store.read("strong_rules").select(M.TOP_RULE_COLUMNS)
