"""Item sets counted on bitmaps."""
from cartlane.operators import mining as M


def test_repeated_and_missing_items_count_once_however_baskets_are_dealt(spark):
    rows = [(["a", "b", "a"],), (["b", "a", None],), (["c"],), (["a", "b", "c"],)] * 50
    for parts in (1, 7):
        found = M.frequent_itemsets(spark.createDataFrame(rows, "items array<string>"), 0.5, num_partitions=parts)
        assert {(tuple(r["items"]), r["freq"], r["support"]) for r in found.collect()} == {
            (("a",), 150, 0.75), (("b",), 150, 0.75), (("c",), 100, 0.5), (("a", "b"), 150, 0.75)}
