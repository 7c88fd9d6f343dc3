"""Changes to a stored warehouse: later deliveries into the cube summaries, and erased customers."""

import pytest

from cartlane.operators.cube import Cube
from cartlane.operators.star import Star
from cartlane.plans import  warehouse
from cartlane.plans.reports import CUBE_SUMMARY_ATTRIBUTES
from cartlane.sources.store import TableStore

from .compare import normalise, spark_rows


def summaries(spark, orders, lines, products):
    star = Star(None, tables={"staged_orders": orders, "lines": lines, "dim_product": products,
                              "dim_time": warehouse.S.dim_time(orders)})
    return normalise(spark_rows(Cube(star).summarize(CUBE_SUMMARY_ATTRIBUTES)))


def test_versions_of_earlier_runs_are_left_to_an_operator(spark, scratch):
    first = TableStore(spark, f"{scratch}/old")
    first.publish("t", spark.range(3))
    second = TableStore(spark, first.root)
    old = second.paths("t")
    second.publish("t", spark.range(2))
    assert second.remove_old_versions("t") == old
    assert first.read("t").count() == 3
