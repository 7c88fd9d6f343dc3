"""Approximate answers stay within their stated error against exact counts."""

from pyspark.sql import functions as F

from cartlane.plans import approximate
from cartlane.plans.context import open_cube, open_star

from .conftest import data_dir


def test_distinct_users_within_five_percent(spark):
    path = data_dir("sf0.01")
    est = {r.aisle: r.users_estimate
           for r in approximate.approx_distinct_users_by_aisle(spark, path).collect()}
    lines = open_cube(spark, path).lines.where(F.col("aisle").isNotNull())
    exact = {r.aisle: r.n for r in lines.groupBy("aisle").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_distinct_users_on_the_large_dimension_path(spark):
    from cartlane.operators.cube import Cube
    path = data_dir("odd")
    small = open_cube(spark, path)
    large = Cube(small.star, max_broadcast_rows=10)
    a = {r.aisle: r.users_estimate for r in approximate.distinct_users_by_aisle(small).collect()}
    b = {r.aisle: r.users_estimate for r in approximate.distinct_users_by_aisle(large).collect()}
    assert a == b


def test_heavy_hitters(spark):
    path = data_dir("odd")
    fact = open_star(spark, path).fact_orders
    total = fact.count()
    exact = {r.product_id: r.n for r in fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n")).collect() if r.product_id is not None}
    got = {r.product_id: r.line_count_estimate
           for r in approximate.approx_top_products(spark, path).collect()}
    assert {p for p, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.005 * total for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * total for p in got)


def _rank_ok(values, v, q):
    values = sorted(values)
    m = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - 0.01 * m <= q * m <= hi + 0.01 * m


def test_basket_size_quantiles(spark):
    path = data_dir("odd")
    sizes = [r.n for r in open_star(spark, path).fact_orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n")).collect()]
    rows = approximate.approx_basket_size_quantiles(spark, path).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    assert all(_rank_ok(sizes, r.lines_per_order, r.quantile) for r in rows)


def test_gap_median_by_segment(spark):
    path = data_dir("odd")
    star = open_star(spark, path)
    gaps = (star.staged_orders.where(F.col("days_since_prior_order").isNotNull())
            .join(star.dim_user.select("user_id", "frequency_category"), "user_id"))
    by_seg = {}
    for r in gaps.select("frequency_category", "days_since_prior_order").collect():
        by_seg.setdefault(r[0], []).append(r[1])
    rows = approximate.approx_gap_median_by_segment(spark, path).collect()
    assert {r.frequency_category for r in rows} == set(by_seg)
    for r in rows:
        assert r.gaps == len(by_seg[r.frequency_category])
        assert _rank_ok(by_seg[r.frequency_category], r.median_gap, 0.5)

