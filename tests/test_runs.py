"""Neighbouring rows packed into one and taken apart again."""

from cartlane.operators.runs import pack_runs, unpack_runs


def test_runs_keep_every_row_nulls_and_order_included(spark):
    rows = [(1, "a", 5, True), (1, "a", None, None), (None, "a", 7, False), (None, None, 8, True), (1, "a", 9, False)]
    df = spark.createDataFrame(rows, "k long, name string, v int, flag boolean").coalesce(1)
    packed = pack_runs(df, ["k", "name"])
    assert [tuple(r) for r in packed.collect()] == [
        (1, "a", [5, None], [True, None]), (None, "a", [7], [False]), (None, None, [8], [True]), (1, "a", [9], [False])]
    assert [tuple(r) for r in unpack_runs(packed, ["v", "flag"]).collect()] == rows
