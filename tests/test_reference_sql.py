"""Each named query equals its reference SQL run by DuckDB on the same files."""

import pytest

from cartlane.plans import (
    reports,
)
from cartlane.plans.reference_sql import reference_sql

from .compare import assert_same
from .conftest import data_dir
ORDERED = {"time_pairs"}
# Queries whose result is allowed to be empty on some data.
MAY_BE_EMPTY = {"user_orders", "user_fact_lines", "duplicate_order_time_rows",
                "orphan_products", "overlong_text_values", "invalid_order_weekdays", "invalid_order_hours"}


SCALE_PATH_REPORTS = {
    "lines_by_frequency": reports.lines_by_frequency_report,
    "department_by_daypart_loyal": reports.department_by_daypart_report,
    "top_aisle_slots": reports.top_aisle_slots_report,
    "slot_by_frequency": reports.slot_by_frequency_report,
    "avg_basket_by_loyalty": reports.avg_basket_by_loyalty_report,
    "aisle_slot_line_counts": reports.aisle_slot_ranking_report,
    "product_hierarchy_rollup": reports.product_hierarchy_report,
    "cube_summaries": reports.cube_summary_report,
    "segment_matrix": reports.segment_matrix_report,
    "weekday_hour_lines": reports.weekday_hour_report,
    "department_reorder_rates": reports.department_reorder_report,
}


@pytest.mark.parametrize("name", sorted(SCALE_PATH_REPORTS))
def test_reports_on_the_large_dimension_path(spark, name):
    """Dimensions too large to broadcast: shuffled joins, hot-product split and
    aggregation before the customer join give the same answers."""
    from cartlane.operators.cube import Cube
    from cartlane.plans.context import open_star
    path = data_dir("odd")
    cube = Cube(open_star(spark, path), max_broadcast_rows=10, hot_share=0.01)
    assert not cube.users_fit_broadcast()
    assert_same(SCALE_PATH_REPORTS[name](cube), reference_sql(name), path,
                require_rows=True)
