from pyspark.sql import functions as F

from cartlane.operators import star as S
from cartlane.sources.raw import RawTables

ORDERS = "order_id long, user_id long, eval_set string, order_number int, order_dow int, " \
         "order_hour_of_day int, days_since_prior_order int"
LINES = "order_id long, product_id long, add_to_cart_order int, reordered int"


def _raw(spark, orders, prior, train=()):
    frames = {
        "departments": spark.createDataFrame([(1, "D")], "department_id long, department string"),
        "aisles": spark.createDataFrame([(1, "a")], "aisle_id long, aisle string"),
        "products": spark.createDataFrame([(p, f"p{p}", 1, 1) for p in range(1, 6)],
                                          "product_id long, product_name string, "
                                          "aisle_id long, department_id long"),
        "shop_orders": spark.createDataFrame(orders, ORDERS),
        "order_products_prior": spark.createDataFrame(list(prior), LINES),
        "order_products_train": spark.createDataFrame(list(train), LINES),
    }
    return RawTables.from_frames(spark, frames)


def test_null_hour_gets_time_row_but_no_fact(spark):
    orders = [(1, 7, "prior", 1, 2, None, None), (2, 7, "prior", 2, 2, 10, 5)]
    star = S.Star(_raw(spark, orders, [(1, 1, 1, 0), (2, 1, 1, 1)]))
    times = {(r.order_hour_of_day, r.order_dow) for r in star.dim_time.collect()}
    assert (None, 2) in times
    assert {r.order_id for r in star.fact_orders.collect()} == {2}
    assert [r.time_id for r in star.dim_time.orderBy("time_id").collect()] == [1, 2]
    # NULL hours number first
    first = star.dim_time.where("time_id = 1").first()
    assert first.order_hour_of_day is None


def test_fact_keeps_smallest_cart_position_and_quarantines(spark):
    orders = [(1, 7, "prior", 1, 2, 9, None), (1, 7, "prior", 1, 2, 9, None),
              (2, 7, "prior", 2, 2, None, 3)]
    prior = [(1, 1, 3, 1), (1, 1, 2, 0), (1, 1, None, 1), (1, None, 4, 0),
             (2, 2, 1, 0), (9, 3, 1, 0), (1, 5, 1, 1), (1, 5, 1, 1)]
    star = S.Star(_raw(spark, orders, prior))
    fact = {(r.order_id, r.product_id): r for r in star.fact_orders.collect()}
    assert set(fact) == {(1, 1), (1, 5)}
    assert fact[(1, 1)].add_to_cart_order == 2 and fact[(1, 1)].reordered is False
    reasons = sorted(r.reason for r in S.quarantined_lines(star.lines,
                                                           star.orders_with_time).collect())
    assert reasons == ["no_time", "null_product", "repeated_pair", "repeated_pair",
                       "repeated_pair", "unknown_order"]


def test_frequency_fixture_and_one_order_users(spark):
    # Gaps per user, in order; user 6 has only a first order.
    gaps = {1: [None, 4], 2: [None, 4, 5], 3: [None, 5], 4: [None, 10], 5: [None, 10, 11],
            6: [None]}
    orders, prior, oid = [], [], 0
    for user, seq in gaps.items():
        for n, g in enumerate(seq, start=1):
            oid += 1
            orders.append((oid, user, "prior", n, 1, 10, g))
            prior.append((oid, 1, 1, 1 if n > 1 else 0))
    star = S.Star(_raw(spark, orders, prior))
    users = {r.user_id: r for r in star.dim_user.collect()}
    assert set(users) == {1, 2, 3, 4, 5}
    assert [(users[u].total_orders, users[u].avg_days_between_orders,
             users[u].frequency_category) for u in range(1, 6)] == [
        (1, 4, "frequent"), (2, 4, "rare"), (1, 5, "regular"), (1, 10, "regular"),
        (2, 10, "rare")]
    assert star.fact_orders.where(F.col("user_id") == 6).count() == 1


def test_raw_read_fails_on_malformed_values(spark, scratch):
    import pytest
    bad = spark.createDataFrame([("1", "x")], "department_id string, department string")
    bad.write.parquet(f"{scratch}/departments.parquet")
    good = RawTables(spark, scratch)["departments"]
    assert good.count() == 1
    bad2 = spark.createDataFrame([("one", "x")], "department_id string, department string")
    bad2.write.parquet(f"{scratch}/aisles_dir/departments.parquet")
    with pytest.raises(Exception, match="malformed"):
        RawTables(spark, f"{scratch}/aisles_dir")["departments"].collect()


def test_csv_reader_flags_and_failfast(spark, scratch):
    import pytest

    from cartlane.sources.raw import read_raw_csv
    path = f"{scratch}/lines.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("order_id,product_id,add_to_cart_order,reordered\n1,2,1,1\n1,3,2,0\n")
    rows = S.order_lines(read_raw_csv(spark, path, "order_products_prior"), "prior").collect()
    assert [r.reordered for r in rows] == [True, False]
    with open(f"{scratch}/orders.csv", "w", encoding="utf-8") as f:
        f.write("order_id;user_id;eval_set;order_number;order_dow;order_hour_of_day;"
                "days_since_prior_order\n1;1;prior;1;0;10;\n2;1;prior;2;0;10;x\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, f"{scratch}/orders.csv", "shop_orders").collect()
    with open(f"{scratch}/good_orders.csv", "w", encoding="utf-8") as f:
        f.write("order_id;user_id;eval_set;order_number;order_dow;order_hour_of_day;"
                "days_since_prior_order\n1;1;prior;1;0;10;\n")
    ok = read_raw_csv(spark, f"{scratch}/good_orders.csv", "shop_orders")
    assert ok.select("days_since_prior_order").first()[0] is None
