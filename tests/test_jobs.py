"""Warehouse, streaming and gate behaviour: reruns, restarts and refusals."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartlane.operators import quality as Q
from cartlane.plans import audits, reports, warehouse
from cartlane.plans.reference_sql import reference_sql
from cartlane.sources.schemas import RAW_TABLES
from cartlane.sources.store import TableStore
from cartlane.streaming import ingest as I

from .compare import assert_same
from .conftest import data_dir


def _copy_tables(spark, src, dst):
    for t in RAW_TABLES:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{dst}/{t}.parquet")


def test_warehouse_rerun_gives_same_tables(spark, scratch):
    _copy_tables(spark, data_dir("sf0.001"), scratch)
    first = {r.table_name: r.row_count for r in warehouse.warehouse_build(spark, scratch).collect()}
    # A stop part way: a pending fact version that was never committed.
    store = warehouse.store_for(spark, scratch)
    store.stage("fact_orders", store.read("fact_orders").limit(3))
    again = {r.table_name: r.row_count for r in warehouse.warehouse_build(spark, scratch).collect()}
    assert first == again
    assert_same(warehouse.store_for(spark, scratch).read("fact_orders"),
                reference_sql("build_fact_orders"), scratch)


def test_clustered_fact_files_cover_narrow_user_ranges(spark, scratch):
    _copy_tables(spark, data_dir("sf0.01"), scratch)
    store, _ = warehouse.run_warehouse_build(spark, scratch)
    layout = warehouse.layout_report(store.read("fact_orders")).collect()
    assert len(layout) > 1
    spans = sorted((r.min_user_id, r.max_user_id) for r in layout)
    for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
        assert hi1 <= lo2
    quarantine = store.read("quarantine")
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "null_product", "unknown_order", "no_time", "repeated_pair"}


def star_tables(spark, time_ids):
    return {
        "dim_time": spark.createDataFrame([(i,) for i in time_ids], "time_id int"),
        "dim_user": spark.createDataFrame([(1,)], "user_id long"),
        "dim_product": spark.createDataFrame([(1,)], "product_id long"),
        "fact_orders": spark.createDataFrame([(1, 1, 1, 1)],
                                             "order_id long, product_id long, user_id long, "
                                             "time_id int"),
    }


def test_gate_publishes_a_clean_star_and_refuses_others(spark, scratch):
    store = TableStore(spark, f"{scratch}/gated")
    with pytest.raises(Q.ConstraintViolation, match="pk_dim_time=1"):
        audits.publish_gated_star(store, star_tables(spark, [1, 1]))
    assert not store.exists("fact_orders")
    assert {r.constraint_name for r in store.read("constraint_report").where("violations > 0").collect()} == {"pk_dim_time"}
    audits.publish_gated_star(store, star_tables(spark, [1, 2]))
    assert store.read("dim_time").count() == 2
    with pytest.raises(Q.ConstraintViolation, match="fk_fact_time=1"):
        audits.publish_gated_star(store, star_tables(spark, [3]))
    assert store.read("dim_time").count() == 2


def test_not_in_semantics(spark):
    from cartlane.operators.joins import not_in
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    assert [r.k for r in not_in(child, spark.createDataFrame([(1,)], "k long"), "k").collect()] == [2]
    assert not_in(child, spark.createDataFrame([(1,), (None,)], "k long"), "k").count() == 0


def test_report_refresh_replaces_reports(spark, scratch):
    _copy_tables(spark, data_dir("sf0.001"), scratch)
    a = {r.report_name: r.row_count for r in reports.cube_report_refresh(spark, scratch).collect()}
    b = {r.report_name: r.row_count for r in reports.cube_report_refresh(spark, scratch).collect()}
    assert a == b and set(a) == set(reports.REFRESHED_REPORTS)
    store = warehouse.store_for(spark, scratch)
    assert store.read("reports/lines_by_frequency").count() == a["lines_by_frequency"]


def test_stream_restart_in_small_batches(spark, scratch):
    src = data_dir("odd")
    star = warehouse.published_star(spark, warehouse.ensure_warehouse(spark, src))
    # Split each line table into many small files that arrive over two runs.
    paths = {}
    for source, table in (("prior", "order_products_prior"), ("train", "order_products_train")):
        folder = f"{scratch}/incoming/{source}"
        lines = spark.read.parquet(f"{src}/{table}.parquet")
        lines.repartition(6).write.parquet(f"{scratch}/all/{source}")
        paths[source] = folder
    store = TableStore(spark, f"{scratch}/out")
    files = {s: sorted(f for f in os.listdir(f"{scratch}/all/{s}") if f.endswith(".parquet"))
             for s in paths}
    for s, names in files.items():
        os.makedirs(paths[s], exist_ok=True)
        for f in names[:3]:
            os.link(f"{scratch}/all/{s}/{f}", f"{paths[s]}/{f}")
    I.run_fact_ingest(spark, paths, star.orders_with_time, store, max_files_per_trigger=1)
    for s, names in files.items():
        for f in names[3:]:
            os.link(f"{scratch}/all/{s}/{f}", f"{paths[s]}/{f}")
    I.run_fact_ingest(spark, paths, star.orders_with_time, store, max_files_per_trigger=1)
    assert len(store.loaded_batches("landed_lines")) > 2
    assert_same(store.read("fact_orders"), reference_sql("build_fact_orders"), src)
    assert_same(store.read("quarantine").select(I.QUARANTINE_COLUMNS),
                reference_sql("streaming_line_quarantine"), src)
    # Running again over the same files adds nothing.
    before = store.read("landed_lines").count()
    I.run_fact_ingest(spark, paths, star.orders_with_time, store, max_files_per_trigger=1)
    assert TableStore(spark, f"{scratch}/out").read("landed_lines").count() == before


def test_incremental_append_rerun(spark, scratch):
    _copy_tables(spark, data_dir("sf0.001"), scratch)
    src = scratch
    first = warehouse.fact_incremental_append(spark, src).count()
    assert warehouse.fact_incremental_append(spark, src).count() == first
    assert_same(warehouse.fact_incremental_append(spark, src),
                reference_sql("build_fact_orders"), src)


def test_dim_user_upsert_is_idempotent(spark, scratch):
    _copy_tables(spark, data_dir("odd"), scratch)
    src = scratch
    a = warehouse.dim_user_upsert(spark, src)
    assert_same(a, reference_sql("build_dim_user"), src)
    b = warehouse.dim_user_upsert(spark, src)
    assert_same(b, reference_sql("build_dim_user"), src)
    assert b.where(F.col("user_id").isNull()).count() == 0


def test_published_star_is_queryable_by_name(spark):
    src = data_dir("sf0.001")
    store = warehouse.ensure_warehouse(spark, src)
    names = warehouse.register_tables(spark, store, "shop_star")
    assert "shop_star.fact_orders" in names
    got = spark.sql("SELECT count(*) AS n FROM shop_star.fact_orders").first().n
    assert got == store.read("fact_orders").count()


def test_require_gates(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "k long, v string")
    with pytest.raises(Q.ConstraintViolation):
        Q.require_not_null(df, ["k"])
    with pytest.raises(Q.ConstraintViolation):
        Q.require_primary_key(df.where("k IS NOT NULL"), ("k",))
    Q.require_primary_key(df.where("v = 'a'"), ("k",))
    parent = spark.createDataFrame([(1,)], "k long")
    Q.require_foreign_key(df, parent, "k")
    with pytest.raises(Q.ConstraintViolation):
        Q.require_foreign_key(spark.createDataFrame([(2,)], "k long"), parent, "k")


def test_read_query_over_registered_star(spark):
    from cartlane.sources.raw import read_query
    src = data_dir("sf0.001")
    store = warehouse.ensure_warehouse(spark, src)
    warehouse.register_tables(spark, store, "shop_star_q")
    df = read_query(spark, "SELECT f.order_id, p.product_name FROM shop_star_q.fact_orders f "
                           "JOIN shop_star_q.dim_product p ON f.product_id = p.product_id")
    assert df.count() == warehouse.published_star(spark, store).fact_orders.join(
        warehouse.published_star(spark, store).dim_product, "product_id").count()


def test_running_counts_restart_without_double_counting(spark, scratch):
    src = data_dir("odd")
    star = warehouse.published_star(spark, warehouse.ensure_warehouse(spark, src))
    paths, files = {}, {}
    for source, table in (("prior", "order_products_prior"), ("train", "order_products_train")):
        spark.read.parquet(f"{src}/{table}.parquet").repartition(5).write.parquet(
            f"{scratch}/all/{source}")
        paths[source] = f"{scratch}/incoming/{source}"
        os.makedirs(paths[source])
        files[source] = sorted(f for f in os.listdir(f"{scratch}/all/{source}")
                               if f.endswith(".parquet"))
    store = TableStore(spark, f"{scratch}/counts")

    def run():
        I.run_daypart_counts(spark, paths, star.orders_with_time, star.dim_user,
                             star.dim_product, star.dim_time, store, max_files_per_trigger=1)

    for s, names in files.items():
        for f in names[:2]:
            os.link(f"{scratch}/all/{s}/{f}", f"{paths[s]}/{f}")
    run()
    for s, names in files.items():
        for f in names[2:]:
            os.link(f"{scratch}/all/{s}/{f}", f"{paths[s]}/{f}")
    run()
    run()
    assert_same(TableStore(spark, f"{scratch}/counts").read("department_daypart_counts"),
                reference_sql("streaming_department_daypart_counts"), src)


def test_pairs_seen_by_the_running_counts_are_kept_on_disk(spark, scratch):
    spark.createDataFrame([(1, 5, 1, 0), (1, 5, 2, 0), (1, 6, 3, 0)], "order_id long, product_id long, add_to_cart_order int, reordered int").write.parquet(f"{scratch}/lines")
    orders = spark.createDataFrame([(1, 3, 1)], "order_id long, user_id long, time_id int")
    products = spark.createDataFrame([(5, "dairy"), (6, "dairy")], "product_id long, department string")
    times = spark.createDataFrame([(1, 9)], "time_id int, order_hour_of_day int")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    store = TableStore(spark, f"{scratch}/counts")
    I.run_daypart_counts(spark, {"prior": f"{scratch}/lines"}, orders, orders.select("user_id"), products, times, store)
    assert [(r.department, r.line_count) for r in store.read("department_daypart_counts").collect()] == [("dairy", 2)]
    state = Path(store.root, "_checkpoints", "daypart", "state")
    assert list(state.rglob("*.zip")) and not list(state.rglob("*.delta"))  # RocksDB's files, not those of a table in memory
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_staging_namespace_is_registered(spark, scratch):
    _copy_tables(spark, data_dir("sf0.001"), scratch)
    staged = {r.table_name: r.row_count for r in warehouse.stage_raw_tables(spark, scratch).collect()}
    n = spark.sql("SELECT count(*) AS n FROM cartlane_staging.shop_orders").first().n
    assert n == staged["shop_orders"]


def test_registration_never_replaces_a_managed_table(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.publish("probe", spark.createDataFrame([(1,)], "x int"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS probe_db LOCATION '{scratch}/db'")
    spark.sql("CREATE TABLE IF NOT EXISTS probe_db.probe (x int) USING parquet")
    with pytest.raises(ValueError):
        warehouse.register_tables(spark, store, "probe_db", ["probe"])
    assert warehouse.register_tables(spark, store, "probe_db_ext", ["probe"]) == ["probe_db_ext.probe"]
    assert warehouse.register_tables(spark, store, "probe_db_ext", ["probe"]) == ["probe_db_ext.probe"]
