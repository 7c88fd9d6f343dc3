"""Lookup layouts: each value's lines come from few files; later writes are checked too."""

import pytest
from pyspark.sql import functions as F

from cartlane.operators import quality as Q
from cartlane.operators.star import Star
from cartlane.plans import warehouse
from cartlane.plans.context import open_star
from cartlane.sources.raw import RawTables
from cartlane.sources.store import TableStore

from .conftest import data_dir
from .test_star import LINES, ORDERS


def test_repeated_key_is_refused_when_a_table_is_written_again(spark, scratch):
    store = TableStore(spark, scratch)
    good = spark.createDataFrame([(1, 1), (1, 2)], "order_id long, product_id long")
    warehouse.publish_checked(store, store.stage("fact_orders", good))
    with pytest.raises(Q.ConstraintViolation):
        warehouse.publish_checked(store, store.stage("fact_orders", good.unionByName(good.limit(1))))
    assert store.read("fact_orders").count() == 2


def test_later_writes_store_the_quarantine_and_the_products_too(spark):
    store = warehouse.ensure_warehouse(spark, data_dir("odd"))
    tables = ("fact_orders", "quarantine", "dim_product")
    before = {table: store.paths(table) for table in tables}
    warehouse.write_clustered_fact(spark, data_dir("odd"))
    store.refresh()
    assert all(store.paths(table) != before[table] for table in tables)


def test_missing_key_with_very_many_rows_is_listed_once_per_row(spark):
    keys = {"user_id": 1, "product_id": 1, "time_id": 1}
    fact = spark.range(3_000_000).select(*(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.lit(value)).alias(c) if c == "product_id" else F.lit(value).alias(c)
                                           for c, value in keys.items()))
    tables = {"fact_orders": fact} | {dim: spark.createDataFrame([(1,)], f"{col} long") for _, col, dim in Q.FACT_FOREIGN_KEYS}
    missing = Q.fact_orphan_keys(tables)
    assert [tuple(r) for r in missing.groupBy("dimension", "key_value").count().collect()] == [("product", 7, 1_000_000)]
    profiles = {r.constraint_name: (r.orphan_rows, r.null_rows) for r in Q.fact_key_profiles(tables).collect()}
    assert profiles == {"fk_fact_product": (1_000_000, 0), "fk_fact_user": (0, 0), "fk_fact_time": (0, 0)}


@pytest.mark.parametrize("parts", [1, 5])
def test_repeated_pairs_are_found_wherever_their_rows_lie(spark, parts):
    rows = [(1, 1), (1, 2), (1, 2), (1, 2), (2, 1), (2, None), (None, 3), (None, 3), (3, 1), (3, 1)]
    keys = spark.createDataFrame(rows, "order_id long, product_id long").repartition(parts)
    found = Q.key_profile(keys, "lines", ("order_id", "product_id")).first()
    assert tuple(found) == ("lines", "order_id, product_id", 3, 2, 3)


def test_each_task_classifies_a_bounded_number_of_lines(spark, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "LINES_PER_TASK", 50, raising=False)
    store = TableStore(spark, scratch)
    raw = {"order_products_prior": spark.createDataFrame([(o, 1, 1, 0) for o in range(1000)], LINES),
           "order_products_train": spark.createDataFrame([], LINES),
           "shop_orders": spark.createDataFrame([(o, o, "prior", 1, 2, 3, None) for o in range(1000)], ORDERS)}
    star = Star(RawTables.from_frames(spark, raw), orders_staged=True)
    warehouse.stage_fact(store, star, star.dim_time)
    lines = store.read("staging/classified_lines")
    assert lines.count() == 1000
    assert lines.select("_metadata.file_path").distinct().count() == 20
