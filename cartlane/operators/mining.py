"""Market-basket mining: baskets, reproducible sampling, frequent itemsets and
association rules with multi-item consequents.

Frequent itemsets grow item by item and are counted over all baskets at once,
on bitmaps. Thresholds are stated as fractions and decided on exact integer
counts, so a rule on a boundary is kept or dropped the same way on any engine. Rules are derived with DataFrame
operations: every split of an itemset into antecedent and consequent is one
bit mask, and the two halves are joined back to the itemsets for their counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import rule_label
from ..session import shared_dir
from .itemsets import count_sets, larger_sets, pack_baskets
from .joins import DEFAULT_BROADCAST_ROWS, HOT_KEY_SHARE, join_dimension

ITEMSET_COLUMNS = ["items", "size", "freq", "support"]
RULE_COLUMNS = ["antecedents", "consequents", "antecedent_support", "consequent_support",
                "support", "confidence", "lift", "leverage", "conviction"]
TOP_RULE_COLUMNS = ["antecedents", "consequents", "support", "confidence", "lift", "leverage"]


def as_fraction(value) -> Fraction:
    """An exact fraction for a threshold such as ``0.01`` (read from its decimal text)."""
    return value if isinstance(value, Fraction) else Fraction(str(value))


def _dec(c: Column | int) -> Column:
    c = F.lit(c) if isinstance(c, int) else c
    return c.cast("decimal(38,0)")


def basket_lines(fact: DataFrame, dim_product: DataFrame, item: str = "product_name",
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 hot_share: float = HOT_KEY_SHARE, product_rows: int | None = None) -> DataFrame:
    """``(order_id, item)`` for every fact line whose product has a catalogue row.

    Items are compared exactly, so equal names of different products are one
    item. Rows are not deduplicated.
    """
    products = dim_product.select("product_id", F.col(item).alias("__item"))
    joined = join_dimension(fact.select("order_id", "product_id"), products, "product_id",
                            "inner", max_broadcast_rows, hot_share, product_rows)
    return joined.select("order_id", F.col("__item").alias(item))


def sample_orders(lines: DataFrame, n: int | None = 10000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct orders (all when fewer), chosen reproducibly.

    Orders are ranked by the MD5 hex digest of ``'<seed>:<order_id>'``, ties
    by ``order_id``; the choice depends neither on partitioning nor on row
    order. Only ``n`` rows per partition reach the final merge.
    """
    orders = lines.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    if n is None:
        return orders
    rank = F.md5(F.concat(F.lit(f"{seed}:"), F.col("order_id").cast("string")))
    return orders.orderBy(rank, "order_id").limit(n)


def sample_baskets(lines: DataFrame, n: int | None = 10000, seed: int = 42) -> DataFrame:
    """Lines of the orders chosen by :func:`sample_orders` (a semi join).

    The sample holds at most ``n`` orders, so it is broadcast.
    """
    if n is None:
        return lines
    return lines.join(F.broadcast(sample_orders(lines, n, seed)), "order_id", "left_semi")


def item_counts(lines: DataFrame, item: str = "product_name") -> DataFrame:
    """Lines and distinct orders per non-NULL item."""
    return (lines.where(F.col(item).isNotNull()).groupBy(item)
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("order_id").alias("order_count")))


def basket_item_counts(lines: DataFrame, item: str = "product_name") -> DataFrame:
    """Lines per (order, item); 2 or more where equal names merge in one basket."""
    return (lines.where(F.col(item).isNotNull()).groupBy("order_id", item)
            .agg(F.count(F.lit(1)).alias("line_count")))


def popular_items(lines: DataFrame, more_than: int = 50, item: str = "product_name") -> DataFrame:
    """Items with strictly more than ``more_than`` lines (lines, not orders)."""
    return (lines.where(F.col(item).isNotNull()).groupBy(item)
            .agg(F.count(F.lit(1)).alias("line_count"))
            .where(F.col("line_count") > more_than)
            .select(F.col(item).alias("item"), "line_count"))


def basket_item_sets(lines: DataFrame, popular: DataFrame | None = None,
                     item: str = "product_name") -> DataFrame:
    """One sorted, distinct item array per order holding at least one kept item.

    With ``popular`` only its items are kept; orders left without one vanish.
    A basket is one order's lines, so each group is bounded by a basket.
    """
    kept = lines.where(F.col(item).isNotNull())
    if popular is not None:
        kept = join_dimension(kept, popular.select(F.col("item").alias(item)), item, "left_semi")
    return kept.groupBy("order_id").agg(F.array_sort(F.collect_set(item)).alias("items"))


def basket_shape(baskets: DataFrame, popular: DataFrame) -> DataFrame:
    """One row: the number of baskets and the number of items of the mining input."""
    marked = (baskets.select(F.lit(True).alias("__basket"))
              .unionByName(popular.select(F.lit(False).alias("__basket"))))
    return marked.agg(F.count_if(F.col("__basket")).alias("baskets"),
                      F.count_if(~F.col("__basket")).alias("items"))


@dataclass(frozen=True)
class Thresholds:
    """Inclusive rule thresholds, as exact fractions."""
    support: Fraction = Fraction(1, 100)
    confidence: Fraction = Fraction(3, 10)
    lift: Fraction = Fraction(6, 5)

    @classmethod
    def of(cls, support=0.01, confidence=0.3, lift=1.2) -> "Thresholds":
        return cls(as_fraction(support), as_fraction(confidence), as_fraction(lift))


def min_count(min_support, n_baskets: int) -> int:
    """Smallest count k with k / N >= min_support, computed exactly."""
    s = as_fraction(min_support)
    return max(1, -((-s.numerator * n_baskets) // s.denominator))


def frequent_itemsets(baskets: DataFrame, min_support=0.01, n_baskets: int | None = None,
                      num_partitions: int | None = None) -> DataFrame:
    """Every item set of any size with support >= ``min_support``.

    ``items`` is sorted; ``freq`` is the number of baskets holding every item;
    ``support`` is freq / N. Empty when there are no baskets. ``num_partitions``
    deals the baskets over so many tasks.

    One pass over the packed baskets counts all sets of one size. The sets
    themselves are gathered between passes: their number depends on the support
    asked for, not on the number of baskets.
    """
    n = baskets.count() if n_baskets is None else n_baskets
    spark = baskets.sparkSession
    k = min_count(min_support, n)
    if num_partitions:
        baskets = baskets.repartition(num_partitions)
    single = (baskets.select(F.explode(F.array_distinct("items")).alias("item")).where(F.col("item").isNotNull())
              .groupBy("item").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= k))
    counts = dict(sorted((r["item"], r["freq"]) for r in single.collect()))
    items = list(counts)
    frequent = {(i,): freq for i, freq in enumerate(counts.values())}
    found = [([items[i] for i in s], len(s), freq) for s, freq in frequent.items()]
    blocks = pack_baskets(baskets, items).persist()
    while larger := larger_sets(list(frequent)):
        frequent = count_sets(blocks, len(items), larger, k)
        found += [([items[i] for i in s], len(s), freq) for s, freq in frequent.items()]
    blocks.unpersist()
    return spark.createDataFrame(found, "items array<string>, size int, freq bigint").withColumn(
        "support", (F.col("freq") / F.lit(n)).cast("double"))


def top_itemsets(itemsets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent itemsets, ties by items ascending."""
    return itemsets.orderBy(F.desc("freq"), "items").limit(n).select(ITEMSET_COLUMNS)


def rule_candidates(itemsets: DataFrame) -> DataFrame:
    """Every split of each itemset of size >= 2 into non-empty antecedent and consequent.

    Masks 1 .. 2^k - 2 select the antecedent items by position; the rest form
    the consequent. Output columns: antecedents, consequents, n_ac.
    """
    multi = itemsets.where(F.col("size") >= 2)
    masks = multi.select(
        "items", F.col("freq").alias("n_ac"),
        F.explode(F.sequence(F.lit(1).cast("long"),
                             F.pow(F.lit(2), F.col("size")).cast("long") - 2)).alias("mask"))
    def in_antecedent(i: Column) -> Column:
        return F.col("mask").bitwiseAND(F.pow(F.lit(2), i).cast("long")) != 0

    return masks.select(
        F.filter("items", lambda x, i: in_antecedent(i)).alias("antecedents"),
        F.filter("items", lambda x, i: ~in_antecedent(i)).alias("consequents"),
        "n_ac")


def association_rules(itemsets: DataFrame, n_baskets: int, min_lift=1) -> DataFrame:
    """Rules A -> C from the frequent itemsets with lift >= ``min_lift`` (exact).

    Every subset of a frequent itemset is frequent, so both halves always
    find their counts. Metrics: antecedent and consequent support, support,
    confidence, lift, leverage and conviction (NULL at confidence 1).
    """
    counts = itemsets.select("items", "freq")
    rules = (rule_candidates(itemsets)
             .join(counts.select(F.col("items").alias("antecedents"), F.col("freq").alias("n_a")),
                   "antecedents")
             .join(counts.select(F.col("items").alias("consequents"), F.col("freq").alias("n_c")),
                   "consequents"))
    lift = as_fraction(min_lift)
    rules = rules.where(_dec(F.col("n_ac")) * _dec(n_baskets) * _dec(lift.denominator)
                        >= _dec(F.col("n_a")) * _dec(F.col("n_c")) * _dec(lift.numerator))
    return with_rule_metrics(rules, n_baskets)


def with_rule_metrics(rules: DataFrame, n_baskets: int) -> DataFrame:
    """Add rule metrics computed from the counts n_ac, n_a, n_c and N."""
    n = F.lit(float(n_baskets))
    n_ac, n_a, n_c = (F.col(c).cast("double") for c in ("n_ac", "n_a", "n_c"))
    confidence = n_ac / n_a
    return rules.select(
        "antecedents", "consequents",
        (n_a / n).alias("antecedent_support"),
        (n_c / n).alias("consequent_support"),
        (n_ac / n).alias("support"),
        confidence.alias("confidence"),
        (n_ac * n / (n_a * n_c)).alias("lift"),
        (n_ac / n - (n_a * n_c) / (n * n)).alias("leverage"),
        F.when(F.col("n_ac") != F.col("n_a"), (1 - n_c / n) / (1 - confidence)).alias("conviction"),
        "n_ac", "n_a", "n_c")


def strong_rules(rules: DataFrame, n_baskets: int, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Rules meeting all three inclusive thresholds, decided on exact counts."""
    s, c, l = thresholds.support, thresholds.confidence, thresholds.lift
    n_ac, n_a, n_c, n = _dec(F.col("n_ac")), _dec(F.col("n_a")), _dec(F.col("n_c")), _dec(n_baskets)
    return rules.where(
        (n_ac * _dec(s.denominator) >= n * _dec(s.numerator))
        & (n_ac * _dec(c.denominator) >= n_a * _dec(c.numerator))
        & (n_ac * n * _dec(l.denominator) >= n_a * n_c * _dec(l.numerator)))


def top_rules(rules: DataFrame, n: int = 10, columns=TOP_RULE_COLUMNS) -> DataFrame:
    """The ``n`` rules with the highest lift, ties by antecedents then consequents."""
    return rules.orderBy(F.desc("lift"), "antecedents", "consequents").limit(n).select(*columns)


def labelled_top_rules(rules: DataFrame, n: int = 5) -> DataFrame:
    """``(position, rule, lift)`` for the ``n`` best rules, e.g. ``A, B → C``."""
    top = rules.orderBy(F.desc("lift"), "antecedents", "consequents").limit(n)
    order = Window.orderBy(F.desc("lift"), "antecedents", "consequents")
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      rule_label("antecedents", "consequents").alias("rule"), "lift")


@dataclass
class MiningResult:
    """Everything one mining run produces."""
    n_baskets: int
    baskets: DataFrame
    popular: DataFrame | None
    itemsets: DataFrame
    rules: DataFrame
    strong: DataFrame


def mine_rules(baskets: DataFrame, min_support=0.01, min_lift=1,
               thresholds: Thresholds = Thresholds(), popular: DataFrame | None = None,
               num_partitions: int | None = None) -> MiningResult:
    """Frequent itemsets, rules with lift >= ``min_lift`` and the strong rules.

    The baskets are checkpointed first: they are counted and read again to find
    itemsets, and the checkpoint also cuts their lineage.
    """
    shared_dir(baskets.sparkSession)
    baskets = baskets.checkpoint(eager=True)
    n = baskets.count()
    itemsets = frequent_itemsets(baskets, min_support, n, num_partitions)
    if n:
        itemsets = itemsets.checkpoint(eager=True)
    rules = association_rules(itemsets, max(n, 1), min_lift)
    return MiningResult(n, baskets, popular, itemsets, rules, strong_rules(rules, max(n, 1), thresholds))
