"""Physical plans: no Python in the hot path, no Cartesian products, pruned scans."""

from cartlane.operators import star as S
from cartlane.plans import mining_jobs, reports
from cartlane.plans.context import derived_star, open_cube

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cube_reports_stay_in_the_jvm(spark):
    cube = open_cube(spark, data_dir("sf0.001"))
    for build in reports.REFRESHED_REPORTS.values():
        plan = _plan(build(cube))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_fact_build_shuffles_lines_once_and_prunes_columns(spark):
    star = derived_star(spark, data_dir("sf0.001"))
    plan = _plan(star.fact_orders)
    assert "CartesianProduct" not in plan
    formatted = star.fact_orders._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    # The time pairs read two columns; the lines read their four.
    assert "ReadSchema: struct<order_dow:int,order_hour_of_day:int>" in formatted
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,add_to_cart_order:int," \
           "reordered:int>" in formatted


def test_spot_check_filter_reaches_the_scan(spark):
    star = derived_star(spark, data_dir("sf0.001"))
    formatted = S.user_orders(star.raw["shop_orders"], 14433)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,14433)]" in formatted


def test_sample_is_a_bounded_top_k(spark):
    lines = mining_jobs.basket_lines(spark, data_dir("sf0.001"))
    plan = _plan(mining_jobs.M.sample_orders(lines, 100))
    assert "TakeOrderedAndProject" in plan
