"""Cube report properties that hold on any data."""

from pyspark.sql import functions as F

from cartlane.plans.context import open_cube

from .conftest import data_dir


def test_cross_tab_cells_sum_to_their_totals(spark):
    from cartlane.plans import reports
    path = data_dir("sf0.01")
    cube = open_cube(spark, path)
    loyal = cube.lines.where(F.col("reorder_category") == "loyal")
    by_dept = {r.department: r.n for r in loyal.groupBy("department").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    for r in reports.department_by_daypart_report(cube).collect():
        cells = [r.Night, r.Morning, r.Afternoon, r.Evening]
        assert sum(c or 0 for c in cells) == by_dept.get(r.department, 0)
        assert all(c is None or c > 0 for c in cells)
    slots = reports.slot_by_frequency_report(cube).collect()
    labelled = cube.lines.where(F.col("time_slot_label").isNotNull()).count()
    assert sum((r.frequent or 0) + (r.regular or 0) + (r.rare or 0) for r in slots) == labelled
