from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cartlane.operators import mining as M
from cartlane.operators.star import Star
from cartlane.plans import mining_jobs, warehouse
from cartlane.sources.raw import RawTables
from cartlane.sources.schemas import RAW_SCHEMAS

from . import bruteforce
from .conftest import data_dir

BASKETS = ["ABC", "ABC", "AB", "A", "BC", "D", "D", "CD"]


def _baskets(spark, baskets):
    rows = [(i, sorted(set(b))) for i, b in enumerate(baskets)]
    return spark.createDataFrame(rows, "order_id long, items array<string>")


def test_eight_baskets_give_twelve_rules(spark):
    result = M.mine_rules(_baskets(spark, BASKETS), min_support=0.25)
    sets = {tuple(r.items): r.freq for r in result.itemsets.collect()}
    assert sets == {("A",): 4, ("B",): 4, ("C",): 4, ("D",): 3, ("A", "B"): 3,
                    ("A", "C"): 2, ("B", "C"): 3, ("A", "B", "C"): 2}
    rules = {(tuple(r.antecedents), tuple(r.consequents)): r for r in result.rules.collect()}
    assert len(rules) == 12
    r = rules[(("A",), ("B", "C"))]
    assert r.support == pytest.approx(0.25) and r.confidence == pytest.approx(0.5)
    assert r.lift == pytest.approx(4 / 3) and r.leverage == pytest.approx(1 / 16)
    assert rules[(("A", "C"), ("B",))].conviction is None
    assert result.strong.count() == 10


def test_support_boundary_is_exact(spark):
    # An item in 7 of 100 baskets is frequent at support 0.07.
    baskets = ["X"] * 7 + ["Y"] * 93
    sets = M.frequent_itemsets(_baskets(spark, baskets), 0.07).collect()
    assert {tuple(r.items) for r in sets} == {("X",), ("Y",)}


def test_popularity_floor_is_strict(spark):
    lines = spark.createDataFrame([(i, "fifty") for i in range(50)] +
                                  [(i, "fifty-one") for i in range(51)],
                                  "order_id long, product_name string")
    assert [r.item for r in M.popular_items(lines, 50).collect()] == ["fifty-one"]


def test_empty_baskets_vanish_after_pruning(spark):
    lines = spark.createDataFrame(
        [(i, ch) for i, b in enumerate(BASKETS + ["E"]) for ch in b],
        "order_id long, product_name string")
    popular = M.popular_items(lines, 1)
    baskets = M.basket_item_sets(lines, popular)
    assert baskets.count() == 8


def test_sample_ignores_partitioning(spark):
    lines = spark.range(0, 5000).select(F.col("id").alias("order_id"),
                                        F.lit("x").alias("product_name"))
    a = {r.order_id for r in M.sample_orders(lines.repartition(7), 100).collect()}
    b = {r.order_id for r in M.sample_orders(lines.coalesce(1), 100).collect()}
    assert a == b and len(a) == 100
    assert M.sample_orders(lines, 10_000).count() == 5000


def test_classic_pipeline_matches_brute_force(spark):
    path = data_dir("sf0.01")
    prepared = mining_jobs.prepare(mining_jobs.basket_lines(spark, path), mining_jobs.CLASSIC)
    result = M.mine_rules(prepared.baskets)
    baskets = [frozenset(r.items) for r in result.baskets.collect()]
    n = len(baskets)
    assert n == result.n_baskets
    expected_sets = bruteforce.frequent(baskets, Fraction(1, 100))
    got_sets = {tuple(r.items): r.freq for r in result.itemsets.collect()}
    assert got_sets == expected_sets
    assert max(len(k) for k in got_sets) >= 2
    expected_rules = bruteforce.rules(expected_sets, n)
    got = {(tuple(r.antecedents), tuple(r.consequents)): (r.n_ac, r.n_a, r.n_c)
           for r in result.rules.collect()}
    assert got == expected_rules
    assert any(len(c) > 1 for _, c in got)
    strong = {(tuple(r.antecedents), tuple(r.consequents)) for r in result.strong.collect()}
    expected_strong = {k for k, (ac, a, c) in expected_rules.items()
                       if 100 * ac >= n and 10 * ac >= 3 * a and 5 * ac * n >= 6 * a * c}
    assert strong == expected_strong


def test_department_rules_match_brute_force(spark):
    path = data_dir("sf0.001")
    star = mining_jobs.open_star(spark, path)
    params = mining_jobs.MiningParams(sample_size=None, more_than=None, item="department")
    result = mining_jobs.mine(mining_jobs.item_lines(star, "department"), params)
    baskets = [frozenset(r.items) for r in result.baskets.collect()]
    expected = bruteforce.frequent(baskets, Fraction(1, 100))
    got = {tuple(r.items): r.freq for r in result.itemsets.collect()}
    assert got == expected


def test_top_and_labelled_rules_order(spark):
    result = M.mine_rules(_baskets(spark, BASKETS), min_support=0.25)
    top = M.top_rules(result.rules, 3).collect()
    assert [r.lift for r in top] == sorted([r.lift for r in top], reverse=True)
    labels = M.labelled_top_rules(result.rules, 5).collect()
    assert [r.position for r in labels] == [1, 2, 3, 4, 5]
    assert labels[0].rule == "A, C → B"


def test_pipeline_on_dirty_names_matches_brute_force(spark):
    # Blank, padded, repeated and NULL product names are items compared exactly.
    path = data_dir("odd")
    lines = mining_jobs.basket_lines(spark, path)
    result = mining_jobs.mine(lines, mining_jobs.CLASSIC)
    baskets = [frozenset(r.items) for r in result.baskets.collect()]
    expected = bruteforce.frequent(baskets, Fraction(1, 100))
    assert {tuple(r.items): r.freq for r in result.itemsets.collect()} == expected
    got = {(tuple(r.antecedents), tuple(r.consequents)): (r.n_ac, r.n_a, r.n_c)
           for r in result.rules.collect()}
    assert got == bruteforce.rules(expected, len(baskets))


def test_sample_is_drawn_without_a_star_over_all_orders(spark, scratch):
    # Of 60 orders only every sixth has a product of the catalogue, so more orders must be drawn than at first.
    orders = [(i, i % 7, "prior", 1, i % 7 if i % 12 else None, 9, None) for i in range(60)]
    lines = [(i, 1 if i % 6 == 0 else 99, 1, 0) for i in range(60)] + [(0, 1, 2, 0)]
    rows = {"departments": [(1, "pantry")], "aisles": [(1, "tea")], "products": [(1, "Green Tea", 1, 1)],
            "shop_orders": orders + orders[:3], "order_products_prior": lines, "order_products_train": []}
    for table, values in rows.items():
        spark.createDataFrame(values, RAW_SCHEMAS[table]).write.parquet(f"{scratch}/{table}.parquet")
    raw = RawTables(spark, scratch)
    every_line = mining_jobs.item_lines(Star(raw))
    params = mining_jobs.MiningParams(sample_size=3)
    drawn = mining_jobs.lines_to_sample(raw, params)
    assert sorted(M.sample_baskets(drawn, 3).collect()) == sorted(M.sample_baskets(every_line, 3).collect())
    assert M.sample_orders(drawn, 3).count() == 3
    assert [r.freq for r in mining_jobs.frequent_itemsets(spark, scratch).collect()] == []
    assert not warehouse.store_for(spark, scratch).exists("fact_orders")
