"""Related products and basket suggestions equal trying every pair and every rule."""

import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest

from cartlane.operators import affinity as A
from cartlane.plans import recommendations
from cartlane.plans.context import open_star
from cartlane.plans.mining_jobs import full_population_rules

from .conftest import data_dir


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 3])
def test_related_items_equal_all_pairs(spark, broadcast_rows):
    rng = random.Random(5)
    baskets = {i: {0} | {int(rng.expovariate(0.08)) for _ in range(rng.randint(0, 7))} for i in range(300)}
    baskets[1000], baskets[1001] = {900, 901}, {902}
    lines = spark.createDataFrame([(o, p) for o, items in baskets.items() for p in items], "order_id long, product_id long")
    count = Counter(p for items in baskets.values() for p in items)
    shared = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    expected = set()
    for a in count:
        ranked = sorted((-Fraction(n, count[a] + count[b] - n), b, n) for (one, b), n in shared.items() if one == a)
        expected |= {(a, rank, b, n, float(-share)) for rank, (share, b, n) in enumerate(ranked[:10], 1)}
    assert {tuple(row) for row in A.related_items(lines, 10, broadcast_rows, 0.05).collect()} == expected


def test_each_task_keeps_only_its_best_pairs(spark):
    lines = open_star(spark, data_dir("odd")).fact_orders
    plan = A.related_items(lines)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def suggestions(baskets, rules):
    out = {}
    for user, (order, items) in baskets.items():
        for antecedents, consequents, confidence in rules:
            if set(antecedents) <= items:
                for item in set(consequents) - items:
                    out[user, item] = (order, max(confidence, out.get((user, item), (0, 0))[1]))
    return out


def test_suggestions_equal_every_rule_on_every_basket(spark):
    rng = random.Random(7)
    items = "abcdefgh"
    rules = [(sorted(half[:k]), sorted(half[k:]), rng.random()) for half in (rng.sample(items, rng.randint(2, 5)) for _ in range(60)) for k in (1,)]
    rules += [(["a", "b"], ["c"], 0.9), (["a", "b"], ["c"], 0.4)]
    lines = [(u, n, 100 * u + n % 3, item) for u in range(80) for n in (1, 2, 2) for item in rng.sample(items, rng.randint(1, 5))]
    lines += [(None, 1, 1, "a"), (900, None, 2, "a"), (901, 1, 3, None)]
    latest = {}
    for user, number, order, item in lines:
        if None not in (user, number, item):
            latest.setdefault(user, {}).setdefault((number, order), set()).add(item)
    baskets = {user: (max(orders)[1], orders[max(orders)]) for user, orders in latest.items()}
    counts = Counter(item for _, held in baskets.values() for item in held)
    found = A.recommend(
        A.latest_baskets(spark.createDataFrame(lines, "user_id long, order_number int, order_id long, product_name string")),
        spark.createDataFrame(rules, "antecedents array<string>, consequents array<string>, confidence double"),
        spark.createDataFrame(list(counts.items()), "item string, freq long"))
    assert {(r.user_id, r.item): (r.order_id, r.confidence) for r in found.collect()} == suggestions(baskets, rules)


def test_suggestions_from_mined_rules(spark):
    folder = data_dir("sf0.01")
    star = open_star(spark, folder)
    names = {r.product_id: r.product_name for r in star.dim_product.collect() if r.product_name is not None}
    latest = {}
    for r in star.fact_orders.select("user_id", "order_number", "order_id", "product_id").collect():
        if r.user_id is not None and r.order_number is not None and r.product_id in names:
            latest.setdefault(r.user_id, {}).setdefault((r.order_number, r.order_id), set()).add(names[r.product_id])
    baskets = {user: (max(orders)[1], orders[max(orders)]) for user, orders in latest.items()}
    rules = [(r.antecedents, r.consequents, r.confidence) for r in full_population_rules(spark, folder).collect()]
    found = recommendations.basket_recommendations(spark, folder).collect()
    assert {(r.user_id, r.product_name): (r.order_id, r.confidence) for r in found} == suggestions(baskets, rules)
    assert found
