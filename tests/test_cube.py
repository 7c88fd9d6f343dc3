"""Measures that do not add up, and measures given as columns."""

from pyspark.sql import functions as F

from cartlane.plans.context import open_cube
from cartlane.plans.reference_sql import reference_sql

from .compare import assert_same
from .conftest import data_dir

#: The star's common table expressions, without the report that follows them.
STAR = reference_sql("segment_matrix").rsplit("\n)\n", 1)[0] + "\n)\n"


def test_aggregate_takes_column_measures(spark):
    cells = open_cube(spark, data_dir("odd")).aggregate(["department"], [F.max("order_number").alias("latest"), "line_count"], frequency_category="rare")
    assert_same(cells, STAR + "SELECT department, max(order_number) AS latest, count(*) AS line_count FROM cube_lines WHERE frequency_category = 'rare' GROUP BY 1", data_dir("odd"), require_rows=True)


def test_drill_counts_distinct_orders(spark):
    cells = open_cube(spark, data_dir("odd")).drill(["department", "aisle"], ["order_count", "line_count"])
    sql = STAR + """SELECT CAST(2 - grouping(department) - grouping(aisle) AS INTEGER) AS level, department, aisle,
        count(DISTINCT order_id) AS order_count, count(*) AS line_count FROM cube_lines GROUP BY ROLLUP (department, aisle)"""
    assert_same(cells, sql, data_dir("odd"), require_rows=True)
