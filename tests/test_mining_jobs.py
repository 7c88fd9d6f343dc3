"""The mining queries equal itemsets and rules enumerated in plain Python."""

from fractions import Fraction

import pytest

from cartlane.plans import mining_jobs, star_queries
from cartlane.plans.reference_sql import reference_sql
from cartlane.plans.warehouse import warehouse_root
from cartlane.sources.store import TableStore

from .bruteforce import frequent, rules
from .compare import duck_rows
from .conftest import data_dir

PATH = "sf0.001"
STAR = reference_sql("segment_matrix").rsplit("\n)\n", 1)[0] + "\n)\n"


def baskets(item, where="TRUE", join="", more_than=0):
    sql = f"""{STAR}, line AS (
        SELECT f.order_id, p.{item} AS item FROM fact_orders f JOIN dim_product p ON f.product_id = p.product_id {join}
        WHERE p.{item} IS NOT NULL AND {where})
    SELECT order_id, list(DISTINCT item) FROM line
    WHERE item IN (SELECT item FROM line GROUP BY item HAVING count(*) > {more_than}) GROUP BY order_id"""
    return [frozenset(items) for _, items in duck_rows(sql, data_dir(PATH))[1]]


def strong(found):
    """Rules of support 0.01, confidence 0.3 and lift 1.2, with their exact counts."""
    n = len(found)
    kept = rules(frequent(found, Fraction(1, 100)), n)
    return {(a, c): (Fraction(both, n), Fraction(both, n_a)) for (a, c), (both, n_a, n_c) in kept.items()
            if 10 * both >= 3 * n_a and 10 * both * n >= 12 * n_a * n_c}


def mined(df):
    return {(tuple(r.antecedents), tuple(r.consequents)): (r.support, r.confidence) for r in df.collect()}


def same(found, want):
    assert found.keys() == want.keys() and want
    for rule, values in want.items():
        assert found[rule] == pytest.approx(tuple(map(float, values)))


def test_rules_between_departments(spark):
    same(mined(mining_jobs.department_association_rules(spark, data_dir(PATH))), strong(baskets("department")))


def test_product_rules_over_all_orders_and_by_segment(spark):
    found = baskets("product_name", more_than=50)
    # fewer orders than the sample size: the classic job mines all of them
    same(mined(mining_jobs.full_population_rules(spark, data_dir(PATH))), strong(found))
    same(mined(mining_jobs.basket_rule_mining(spark, data_dir(PATH))), strong(found))
    by_segment = mining_jobs.rules_by_frequency_segment(spark, data_dir(PATH))
    for segment in ("frequent", "regular", "rare"):
        own = baskets("product_name", f"u.frequency_category = '{segment}'", "JOIN dim_user u ON f.user_id = u.user_id", more_than=50)
        assert mined(by_segment.where(f"frequency_category = '{segment}'")).keys() == strong(own).keys()


def test_top_itemsets_and_stored_labels(spark):
    found = frequent(baskets("product_name", more_than=50), Fraction(1, 100))
    top = mining_jobs.top_itemsets(spark, data_dir(PATH)).collect()
    assert sorted((found[tuple(r["items"])] for r in top), reverse=True) == sorted(found.values(), reverse=True)[:10]
    labelled = mining_jobs.labelled_top_rules(spark, data_dir(PATH)).collect()
    store = TableStore(spark, warehouse_root(spark, data_dir(PATH), "mining"))
    assert labelled and sorted(labelled) == sorted(store.read("labelled_top_rules").collect())


def test_preview_rows(spark):
    rows = star_queries.preview_rows(spark, data_dir(PATH)).collect()
    assert rows
