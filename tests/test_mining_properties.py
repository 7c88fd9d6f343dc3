"""Random small basket sets: the Spark miner equals brute-force enumeration."""

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartlane.operators import mining as M

from . import bruteforce

ITEMS = ["a", "b", "c", "d", "e", "Ä", "b "]
baskets_strategy = st.lists(st.sets(st.sampled_from(ITEMS), min_size=1, max_size=5),
                            min_size=1, max_size=25)
support_strategy = st.sampled_from([Fraction(1, 10), Fraction(1, 4), Fraction(1, 3),
                                    Fraction(1, 2)])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(baskets=baskets_strategy, support=support_strategy)
def test_itemsets_and_rules_equal_brute_force(spark, baskets, support):
    rows = [(i, sorted(b)) for i, b in enumerate(baskets)]
    df = spark.createDataFrame(rows, "order_id long, items array<string>")
    n = len(baskets)
    itemsets = M.frequent_itemsets(df, support, n)
    got = {tuple(r.items): r.freq for r in itemsets.collect()}
    expected = bruteforce.frequent([frozenset(b) for b in baskets], support)
    assert got == expected
    rules = M.association_rules(itemsets, n)
    got_rules = {(tuple(r.antecedents), tuple(r.consequents)): (r.n_ac, r.n_a, r.n_c)
                 for r in rules.collect()}
    assert got_rules == bruteforce.rules(expected, n)
