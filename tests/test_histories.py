"""Order histories: segments over time, curves with open cases, and the next gap."""

import random
from itertools import permutations
from pathlib import Path

from cartlane.operators import histories as H
from cartlane.plans import histories
from cartlane.plans.context import open_star

from .conftest import data_dir


def test_latest_segments_are_those_of_the_customer_dimension(spark):
    star = open_star(spark, data_dir("sf0.01"))
    unnumbered = star.staged_orders.where("order_number IS NULL").select("user_id").distinct()
    columns = ["user_id", "frequency_category", "reorder_category"]
    current = histories.customer_segment_history(spark, data_dir("sf0.01")).where("valid_to IS NULL").select(columns)
    expected = star.dim_user.select(columns).join(unnumbered, "user_id", "left_anti")
    assert current.join(unnumbered, "user_id", "left_anti").exceptAll(expected).count() == 0
    assert expected.exceptAll(current).count() == 0


def test_return_curve_by_hand(spark):
    orders = [(1, 1, None), (2, 2, 5), (3, 3, 5), (4, 4, 9)]
    staged = spark.createDataFrame([(i, 1, n, gap) for i, n, gap in orders] + [(9, 2, 1, None), (10, 2, 2, 5)],
                                   "order_id long, user_id long, order_number int, days_since_prior_order int")
    # Customer 1 visits aisle 7 on days 0, 5 and 19; customer 2 on day 0 only, and shops until day 5.
    fact = spark.createDataFrame([(1, 70), (2, 70), (2, 71), (3, 80), (4, 71), (9, 70), (10, 99)], "order_id long, product_id long")
    products = spark.createDataFrame([(70, 7), (71, 7), (80, 8)], "product_id long, aisle_id long")
    rows = H.return_curves(staged, fact, products).orderBy("days").collect()
    # Visits last 5 (back), 14 (back), 0 (open) and 5 days (open).
    assert [tuple(r) for r in rows] == [(7, 5, 3, 1, 1 - 1 / 3), (7, 14, 1, 1, 0.0)]


def test_sequences_equal_trying_every_order(spark):
    rng = random.Random(3)
    rows = [(u, n, 10 * u + n, p) for u in range(60) for n in range(1, 6) for p in {int(rng.expovariate(0.5)) for _ in range(3)}]
    rows += [(None, 1, 1, 0), (900, None, 2, 1), (901, 1, 9010, 77)]
    first = {}
    for user, number, order, product in rows:
        if user is not None and number is not None:
            placed = first.setdefault(user, {})
            placed[product] = min(placed.get(product, (number, order)), (number, order))
    expected = {}
    for size in range(2, 9):
        for sequence in permutations(range(8), size) if size < 5 or expected.get(size - 1) else ():
            n = sum(all(a in own and b in own and own[a] < own[b] for a, b in zip(sequence, sequence[1:], strict=False)) for own in first.values())
            if n > 4 and n >= 0.1 * len(first):
                expected.setdefault(size, {})[sequence] = n
    fact = spark.createDataFrame(rows, "user_id long, order_number int, order_id long, product_id long")
    found = H.uptake_sequences(fact, more_than=4, min_support=0.1).collect()
    assert {tuple(r.products): r.customers for r in found} == {s: n for own in expected.values() for s, n in own.items()}
    assert all(r.support == r.customers / len(first) for r in found) and len(expected) > 1
    assert H.uptake_sequences(fact.limit(0)).collect() == []


def test_sequences_store_one_row_per_customer_not_one_per_pair_of_purchases(spark):
    def stored():
        return sum(f.stat().st_size for f in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("*") if f.is_file())

    # Every customer takes up the same 60 products, one a time, in an order of their own.
    rng = random.Random(4)
    rows = [(u, n, 100 * u + n, p) for u in range(200) for n, p in enumerate(rng.sample(range(60), 60))]
    fact = spark.createDataFrame(rows, "user_id long, order_number int, order_id long, product_id long")
    before = stored()
    assert H.uptake_sequences(fact, more_than=180).collect() == []
    assert stored() - before < 2_000_000
