"""Jobs follow the files they are given: replaced, malformed and delimited deliveries."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartlane.operators.star import Star
from cartlane.plans import star_queries, streaming_jobs, warehouse
from cartlane.plans.reference_sql import reference_sql
from cartlane.session import shared_root, source_name
from cartlane.sources.raw import RawTables
from cartlane.sources.schemas import CSV_SEPARATORS, RAW_SCHEMAS, RAW_TABLES
from cartlane.sources.store import TableStore

from .compare import assert_same
from .conftest import data_dir

FOLLOWING = {
    "fact_incremental_append": (warehouse.fact_incremental_append, "build_fact_orders"),
    "dim_user_upsert": (warehouse.dim_user_upsert, "build_dim_user"),
    "streaming_fact_ingest": (streaming_jobs.streaming_fact_ingest, "build_fact_orders"),
    "streaming_line_quarantine": (streaming_jobs.streaming_line_quarantine, "streaming_line_quarantine"),
    "streaming_department_daypart_counts": (streaming_jobs.streaming_department_daypart_counts, "streaming_department_daypart_counts"),
}


def deliver(spark, source, folder):
    for table in RAW_TABLES:
        spark.read.parquet(f"{source}/{table}.parquet").write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def test_results_follow_a_replaced_delivery(spark, scratch):
    for source in (data_dir("odd"), data_dir("sf0.001")):
        deliver(spark, source, scratch)
        for job, sql in FOLLOWING.values():
            assert_same(job(spark, scratch), reference_sql(sql), source)


def test_a_stop_before_the_commit_merges_nothing(spark, scratch, monkeypatch):
    stats = spark.createDataFrame([(1, 2, 10, 3, 7, 4, 1)], f"user_id long, {', '.join(f'{c} long' for c in warehouse.STAT_COLUMNS)}")
    store = TableStore(spark, f"{scratch}/merge")
    store.commit(store.stage("user_stats", stats), store.stage("dim_user", warehouse.dim_user_from_user_stats(stats)))
    with monkeypatch.context() as stopped:
        stopped.setattr(TableStore, "_commit_many", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            warehouse.upsert_dim_user(store, "more", stats)
    store = TableStore(spark, store.root)
    assert warehouse.upsert_dim_user(store, "more", stats)
    assert not warehouse.upsert_dim_user(TableStore(spark, store.root), "more", stats)
    assert store.read("user_stats").first().gap_orders == 4


def lines(spark, *rows):
    return spark.createDataFrame(rows, "source string, order_id long, product_id long, add_to_cart_order int, reordered boolean, reordered_raw int")


def test_incremental_fact_keeps_one_stored_row(spark, scratch):
    frames = {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in RAW_TABLES}
    frames["shop_orders"] = spark.createDataFrame([(1, 7, "prior", 1, 2, 10, None)], RAW_SCHEMAS["shop_orders"])
    star = Star(RawTables.from_frames(spark, frames))
    store = TableStore(spark, f"{scratch}/incremental")
    for batch, position in (("a", 5), ("b", 3), ("c", 4)):
        assert warehouse.load_fact_batch(store, star, batch, lines(spark, (batch, 1, 9, position, True, 1)))
    assert not warehouse.load_fact_batch(store, star, "c", lines(spark, ("c", 1, 9, 4, True, 1)))
    assert [r.add_to_cart_order for r in warehouse.read_incremental_fact(store).collect()] == [3]
    written = store.paths("fact_incremental")
    assert warehouse.load_fact_batch(store, star, "d", lines(spark, ("d", 1, 8, 1, True, 1)))
    assert store.paths("fact_incremental")[:-1] == written  # a new product is only added
    assert sorted(r.product_id for r in warehouse.read_incremental_fact(store).collect()) == [8, 9]
    refused = store.read("fact_quarantine").collect()
    assert sorted((r.source, r.add_to_cart_order, r.reordered, r.reason) for r in refused) == [("a", 5, 1, "repeated_pair"), ("c", 4, 1, "repeated_pair")]


def test_malformed_values_fail_the_load(spark, scratch):
    deliver(spark, data_dir("sf0.001"), scratch)
    warehouse.stage_raw_tables(spark, scratch)
    staged = warehouse.store_for(spark, scratch).read("staging/order_products_prior")
    assert dict(staged.dtypes)["reordered"] == "boolean"
    for table, column, value in (("order_products_prior", "reordered", F.lit(2)), ("shop_orders", "days_since_prior_order", F.lit(15.7))):
        bad = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").withColumn(column, value)
        bad.write.mode("overwrite").parquet(f"{scratch}/{table}.parquet")
        with pytest.raises(PySparkException, match="malformed value"):
            RawTables(spark, scratch)[table].write.format("noop").mode("overwrite").save()


def test_delimited_files_give_the_same_star(spark, scratch):
    for table in RAW_TABLES:
        df = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        for name, kind in df.dtypes:
            if kind == "string":  # text carries neither an empty name nor line breaks, quotes or separators
                df = df.withColumn(name, F.when(F.trim(name) != "", F.regexp_replace(name, r"[\r\n\"\;,]", " ")))
        df.write.parquet(f"{scratch}/typed/{table}.parquet")
        df.write.option("header", True).option("sep", CSV_SEPARATORS[table]).option("quote", "").option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/text/{table}.csv")
    built = {}
    for kind in ("typed", "text"):
        store, built[kind] = warehouse.run_warehouse_build(spark, f"{scratch}/{kind}")
        built[kind + " rows"] = {t: sorted(map(str, store.read(t).collect())) for t in ("dim_product", "dim_user", "fact_orders")}
    assert built["typed"] == built["text"]
    assert built["typed rows"] == built["text rows"]


def test_star_tables_are_written_on_every_call(spark, scratch):
    deliver(spark, data_dir("odd"), scratch)
    warehouse.ensure_warehouse(spark, scratch)
    for table, job in {"dim_time": star_queries.build_dim_time, "fact_orders": star_queries.build_fact_orders, "dim_user": star_queries.build_dim_user, "dim_product": star_queries.build_dim_product}.items():
        before = warehouse.store_for(spark, scratch).paths(table)
        assert_same(job(spark, scratch), reference_sql(f"build_{table}"), data_dir("odd"))
        assert warehouse.store_for(spark, scratch).paths(table) != before


def test_shared_folder():
    assert shared_root("spark://a:7077", "s3a://b/c/", None, "/w") == "s3a://b/c"
    assert shared_root("yarn", None, "hdfs://n/c/3f2a", None) == "hdfs://n/c"
    assert shared_root("local[8]", None, None, "/w") == "/w/_cartlane_shared"
    with pytest.raises(RuntimeError):
        shared_root("yarn", None, None, "/w")
    assert source_name("s3a://bucket/day/") == "s3a://bucket/day"


def test_streamed_lines_need_no_stored_star(spark, scratch):
    deliver(spark, data_dir("sf0.001"), scratch)
    assert_same(streaming_jobs.streaming_fact_ingest(spark, scratch), reference_sql("build_fact_orders"), data_dir("sf0.001"))
    assert not warehouse.store_for(spark, scratch).exists("fact_orders")
