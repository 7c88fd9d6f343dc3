from decimal import Decimal

from pyspark.sql import functions as F

from cartlane.functions import labels as L


def test_part_of_day_edges(spark):
    df = spark.createDataFrame([(h,) for h in [5, 6, 11, 12, 17, 18, 24, None]], "h int")
    got = [r[0] for r in df.select(L.part_of_day("h")).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening",
                   "Evening", "Evening"]


def test_day_name_edges(spark):
    df = spark.createDataFrame([(d,) for d in [0, 6, 7, None]], "d int")
    assert [r[0] for r in df.select(L.day_name("d")).collect()] == [
        "Sunday", "Saturday", None, None]


def test_time_slot_label(spark):
    df = spark.createDataFrame([("Monday", "Morning"), (None, "Evening")], "d string, p string")
    assert [r[0] for r in df.select(L.time_slot_label("d", "p")).collect()] == [
        "Monday Morning", None]


def test_frequency_segments_use_exact_mean(spark):
    # (gap sum, gap count) -> segment; a mean strictly between 4 and 5 is rare.
    cases = [(4, 1, "frequent"), (9, 2, "rare"), (5, 1, "regular"), (10, 1, "regular"),
             (21, 2, "rare"), (8, 2, "frequent"), (20, 2, "regular")]
    df = spark.createDataFrame([(s, c) for s, c, _ in cases], "s long, c long")
    got = [r[0] for r in df.select(L.frequency_category("s", "c")).collect()]
    assert got == [e for _, _, e in cases]


def test_reorder_segments_and_percent(spark):
    cases = [(4, 5, "80.00", "loyal"), (1603, 2004, "79.99", "explorer"),
             (3, 4, "75.00", "balanced"), (2, 5, "40.00", "balanced"),
             (1, 3, "33.33", "explorer"), (23, 4000, "0.58", "explorer"),
             (1, 8, "12.50", "explorer"), (1, 200, "0.50", "explorer")]
    df = spark.createDataFrame([(r, n) for r, n, _, _ in cases], "r long, n long")
    got = df.select(L.percent_reordered("r", "n").alias("p"),
                    L.reorder_category("r", "n").alias("c")).collect()
    assert [row.p for row in got] == [Decimal(p) for _, _, p, _ in cases]
    assert [row.c for row in got] == [c for _, _, _, c in cases]


def test_trunc_div_truncates_toward_zero(spark):
    df = spark.createDataFrame([(9, 2), (-9, 2), (8, 2), (0, 3)], "a long, b long")
    assert [r[0] for r in df.select(L.trunc_div("a", "b")).collect()] == [4, -4, 4, 0]


def test_rule_label(spark):
    df = spark.createDataFrame([(["A", "B"], ["C"])], "a array<string>, c array<string>")
    assert df.select(L.rule_label("a", "c")).first()[0] == "A, B → C"


def test_labels_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(1,)], "h int").select(L.part_of_day("h"), L.day_name(F.col("h")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
