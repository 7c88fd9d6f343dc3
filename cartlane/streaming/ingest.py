"""Streaming ingest of order lines into the fact, the quarantine and running
department / part-of-day counts.

Order lines arrive as files in any order and batch sizes; orders, the time
rows and the dimensions are static. Each micro-batch is handled in
``foreachBatch`` and written through the table store under the epoch id, so
a replayed epoch after a restart is recognised and skipped: nothing is lost
and nothing is written twice. Progress lives in a checkpoint below the
shared folder.

Which row of a repeated (order, product) pair is kept depends on rows that
may arrive later (the smallest cart position wins), so accepted rows land
append-only and the fact is compacted from the landed rows once the
available input is consumed. The running counts only need to know whether
a pair was seen, so they deduplicate in streaming state.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import part_of_day
from ..operators import star as S
from ..operators.joins import broadcast_if_small
from ..sources.schemas import FACT_COLUMNS, RAW_SCHEMAS
from ..sources.store import TableStore

QUARANTINE_COLUMNS = ["source", "order_id", "product_id", "add_to_cart_order", "reordered",
                      "reason"]
LANDED_SCHEMA = ("source string, order_id bigint, product_id bigint, add_to_cart_order int, "
                 "reordered boolean, reordered_raw int, user_id bigint, order_number int, "
                 "days_since_prior_order int, time_id int")
QUARANTINE_SCHEMA = ("source string, order_id bigint, product_id bigint, "
                     "add_to_cart_order int, reordered int, reason string")


#: Streaming state in RocksDB: on disk, with one memory bound for all of an executor's tasks.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk; the session's own settings come back after."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def line_stream(spark: SparkSession, path: str, source: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw order lines from the files at ``path`` (folder or glob)."""
    reader = spark.readStream.schema(RAW_SCHEMAS["order_products_prior"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return S.order_lines(reader.parquet(path), source)


def classify_batch(lines: DataFrame, orders_time: DataFrame) -> DataFrame:
    """Per-row checks that need no other line: NULL product, unknown order, no time."""
    orders = orders_time.select("order_id", "user_id", "order_number",
                                "days_since_prior_order", "time_id",
                                F.lit(True).alias("__found"))
    joined = lines.join(orders, "order_id", "left")
    reason = (F.when(F.col("product_id").isNull(), "null_product")
              .when(F.col("__found").isNull(), "unknown_order")
              .when(F.col("time_id").isNull(), "no_time"))
    return joined.withColumn("reason", reason).drop("__found")


def ingest_lines(spark: SparkSession, streams: list[DataFrame], orders_time: DataFrame,
                 store: TableStore, checkpoint: str) -> None:
    """Consume the available lines: land accepted rows, quarantine rejected ones."""
    stream = streams[0]
    for s in streams[1:]:
        stream = stream.unionByName(s)

    def handle(batch: DataFrame, epoch: int) -> None:
        # Epochs count from 0 again if the progress is reset; the stream's id does not repeat.
        stream_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        if any(not b.startswith(stream_id) for b in store.loaded_batches("landed_lines")):
            store.commit(store.stage("landed_lines", spark.createDataFrame([], LANDED_SCHEMA)),
                         store.stage("stream_quarantine", spark.createDataFrame([], QUARANTINE_SCHEMA)))
        name = f"{stream_id}-{epoch}"
        checked = classify_batch(batch, orders_time).persist()
        store.append("landed_lines", checked.where(F.col("reason").isNull())
                     .select(*[c.split(" ")[0] for c in LANDED_SCHEMA.split(", ")]),
                     name)
        store.append("stream_quarantine", checked.where(F.col("reason").isNotNull())
                     .select("source", "order_id", "product_id", "add_to_cart_order",
                             F.col("reordered_raw").alias("reordered"), "reason"), name)
        checked.unpersist()

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def compact_landed(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """(fact, repeated-pair rejects) from all landed rows.

    Of each (order, product) pair the row with the smallest cart position
    (NULL last) is kept. An order's lines stay together, as shuffles compress them better so.
    """
    from pyspark.sql import Window
    landed = store.read("landed_lines", LANDED_SCHEMA).repartition("order_id")
    pair = Window.partitionBy("order_id", "product_id").orderBy(
        F.col("add_to_cart_order").asc_nulls_last(), F.col("reordered").asc_nulls_last())
    ranked = landed.withColumn("__rank", F.row_number().over(pair))
    fact = ranked.where(F.col("__rank") == 1).select(FACT_COLUMNS)
    repeats = ranked.where(F.col("__rank") > 1).select(
        "source", "order_id", "product_id", "add_to_cart_order",
        F.col("reordered_raw").alias("reordered"), F.lit("repeated_pair").alias("reason"))
    return fact, repeats


def run_fact_ingest(spark: SparkSession, line_paths: dict[str, str], orders_time: DataFrame,
                    store: TableStore, max_files_per_trigger: int | None = None) -> None:
    """Stream the lines in, then publish the compacted fact and the full quarantine."""
    streams = [line_stream(spark, path, source, max_files_per_trigger)
               for source, path in line_paths.items()]
    ingest_lines(spark, streams, orders_time, store, f"{store.root}/_checkpoints/ingest")
    fact, repeats = compact_landed(store)
    quarantine = store.read("stream_quarantine", QUARANTINE_SCHEMA).unionByName(repeats)
    fact_p = store.stage("fact_orders", fact)
    quarantine_p = store.stage("quarantine", quarantine)
    store.commit(fact_p, quarantine_p)


def run_daypart_counts(spark: SparkSession, line_paths: dict[str, str], orders_time: DataFrame,
                       dim_user: DataFrame, dim_product: DataFrame, dim_time: DataFrame,
                       store: TableStore, max_files_per_trigger: int | None = None) -> None:
    """Keep cube-line counts per (department, part of day) up to date as lines arrive.

    Each (order, product) pair counts once, whichever of its rows arrives
    first; the aggregation state and the seen pairs live in the checkpoint,
    so a restart continues without double counting. Every epoch replaces the
    stored counts with the complete current result. The seen pairs grow with the
    lines, so they are kept on the executors' disks, with bounded memory.
    """
    streams = [line_stream(spark, path, source, max_files_per_trigger)
               for source, path in line_paths.items()]
    stream = streams[0]
    for s in streams[1:]:
        stream = stream.unionByName(s)
    orders = orders_time.where(F.col("time_id").isNotNull()).select("order_id", "user_id",
                                                                    "time_id")
    pairs = (stream.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
             .dropDuplicates(["order_id", "product_id"]))
    times = broadcast_if_small(dim_time.select(
        "time_id", part_of_day("order_hour_of_day").alias("part_of_day_category")))
    lines = (pairs.join(orders, "order_id")
             .join(dim_user.select("user_id"), "user_id", "left_semi")
             .join(dim_product.select("product_id", "department"), "product_id")
             .join(times, "time_id"))
    counts = lines.groupBy("department", "part_of_day_category").agg(
        F.count(F.lit(1)).alias("line_count"))

    def handle(batch: DataFrame, epoch: int) -> None:
        store.publish("department_daypart_counts", batch)

    with state_on_disk(spark):
        query = (counts.writeStream.outputMode("complete").foreachBatch(handle)
                 .option("checkpointLocation", f"{store.root}/_checkpoints/daypart")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
