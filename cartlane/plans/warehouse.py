"""Warehouse jobs: staging, the gated star build, the clustered fact layout,
batch appends of the fact and the merge of new orders into the customer
dimension.

All jobs write through :class:`~cartlane.sources.store.TableStore`, so a
stop part way leaves no partial table and a rerun replaces, never appends
twice. Jobs write below the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.labels import (
    frequency_category,
    percent_reordered,
    reorder_category,
    trunc_div,
)
from ..operators import star as S
from ..operators.joins import join_dimension
from ..operators.star import Star
from ..session import warehouse_root
from ..sources.raw import RawTables, raw_path
from ..sources.schemas import (
    DIM_USER_COLUMNS,
    FACT_COLUMNS,
    PRIMARY_KEYS,
    RAW_SCHEMAS,
    RAW_TABLES,
    STAR_SCHEMAS,
    STAR_TABLES,
)
from ..sources.store import Pending, TableStore
from . import audits

#: Rows per clustered fact file; each file then covers a narrow user_id range.
FACT_ROWS_PER_FILE = 2_000_000
#: Raw lines that one task joins to their orders and ranks; so many are sorted in memory.
LINES_PER_TASK = 1_000_000
#: The incremental fact also keeps the line table that each row came from.
STORED_FACT = T.StructType([T.StructField("source", T.StringType()), *STAR_SCHEMAS["fact_orders"]])
#: Raised when the star's definitions change, so that stored tables are built again.
DEFINITION_VERSION = 2
#: Sort order of the clustered fact: one customer's lines sit together.
FACT_CLUSTER_KEYS = ["user_id", "order_number", "order_id", "product_id"]
#: Columns of the fact that differ between the lines of one order.
LINE_COLUMNS = ("product_id", "add_to_cart_order", "reordered")
PRODUCT_CLUSTER_KEYS = ["department_id", "aisle_id", "product_id"]


def store_for(spark: SparkSession, source_dir: str, area: str = "warehouse") -> TableStore:
    return TableStore(spark, warehouse_root(spark, source_dir, area))


def range_files(df: DataFrame, rows: int, rows_per_file: int) -> int:
    """Files for ``rows`` rows: by size, but never fewer than the shuffle width,
    so the write itself stays parallel on small inputs."""
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    return max(width, -(-rows // rows_per_file))


def cluster(df: DataFrame, keys: list[str], files: int) -> DataFrame:
    """Range-partition by the leading key and sort each file by ``keys``.

    Range boundaries come from a sample of the key, so files hold similar
    row counts and disjoint key ranges; a skewed value may still fill one file.
    """
    return df.repartitionByRange(files, keys[0]).sortWithinPartitions(*keys)


def product_files(raw: RawTables) -> int:
    """Files of the product dimension: one, unless it outgrows a task."""
    return raw["products"].count() // FACT_ROWS_PER_FILE + 1


# -- staging --------------------------------------------------------------------

def stage_raw(spark: SparkSession, raw: RawTables, store: TableStore) -> dict[str, int]:
    """Write the six typed staging tables; orders with identical repeats once.

    Types are enforced on read, so a malformed value fails the job before
    anything is committed.
    """
    counts = {}
    pending = []
    for table in RAW_TABLES:
        df = raw[table]
        if table == "shop_orders":
            df = S.stage_orders(df)
        elif "reordered" in df.columns:
            df = df.withColumn("reordered", F.col("reordered").cast("boolean"))
        pending.append(store.stage(f"staging/{table}", df))
    store.commit(*pending)
    for p in pending:
        counts[p.name.split("/", 1)[1]] = p.row_count
    return counts


def staged_raw(spark: SparkSession, store: TableStore) -> RawTables:
    """The committed staging tables as raw tables (orders already deduplicated)."""
    return RawTables.from_frames(spark, {t: store.read(f"staging/{t}") for t in RAW_TABLES})


# -- the star ---------------------------------------------------------------------

def stage_fact(store: TableStore, star: Star, dim_time_df: DataFrame,
               fact_rows_per_file: int = FACT_ROWS_PER_FILE) -> tuple[Pending, Pending]:
    """Write the quarantine and the fact, clustered by customer, without publishing them.

    Every raw line is classified once; the classified lines are stored in staging. The number
    of tasks follows the number of lines, so that each sorts its lines in memory.
    """
    raw = star.raw
    orders_time = S.orders_with_time(star.staged_orders, dim_time_df, star.max_broadcast_rows)
    lines = S.all_order_lines(raw["order_products_prior"], raw["order_products_train"], source=True)
    tasks = range_files(lines, lines.count(), LINES_PER_TASK)
    lines = (lines.select("order_id", "source", "product_id", "add_to_cart_order", "reordered_raw")
             .repartition(tasks, "order_id").withColumn("reordered", F.col("reordered_raw").cast("boolean")))
    orders_time = orders_time.repartition(tasks, "order_id").hint("shuffle_hash")
    classified = S.classify_lines(lines, orders_time).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
    lines_p = store.stage("staging/classified_lines", classified, partition_by=["status"])
    store.commit(lines_p)
    staged_lines = store.read_pending(lines_p)

    quarantine_p = store.stage("quarantine", staged_lines.where(F.col("status") == "rejected")
                               .select("source", "order_id", "product_id", "add_to_cart_order",
                                       F.col("reordered_raw").alias("reordered"), "reason"))
    # Columns that the lines of an order share stand side by side, as shuffles compress them better so.
    kept = staged_lines.where(F.col("status") == "accepted").select(
        sorted(FACT_COLUMNS, key=lambda c: c in LINE_COLUMNS))
    files = range_files(kept, lines_p.row_count, fact_rows_per_file)
    fact_p = store.stage("fact_orders", cluster(kept, FACT_CLUSTER_KEYS, files).select(FACT_COLUMNS))
    return quarantine_p, fact_p


def build_star(spark: SparkSession, raw: RawTables, store: TableStore,
               strict_foreign_keys: bool = False, fact_rows_per_file: int = FACT_ROWS_PER_FILE
               ) -> dict[str, int]:
    """Build, gate and publish fact_orders, dim_time, dim_user and dim_product.

    Steps: time rows; every raw line classified once (kept, or rejected with
    a reason) and written to staging; the fact from the kept lines, clustered
    by customer; the customer and product dimensions. The four tables are
    written as pending versions, their primary keys are gated, and only then
    are all four committed. Rejected lines go to ``quarantine``. Foreign-key
    orphans are reported in ``foreign_key_audit``; with
    ``strict_foreign_keys`` they also block the publish.
    """
    star = Star(raw, orders_staged=True)
    time_p = store.stage("dim_time", star.dim_time)
    dim_time_df = store.read_pending(time_p, STAR_SCHEMAS["dim_time"])
    quarantine_p, fact_p = stage_fact(store, star, dim_time_df, fact_rows_per_file)
    fact = store.read_pending(fact_p, STAR_SCHEMAS["fact_orders"])

    user_p = store.stage("dim_user", S.dim_user(star.staged_orders, fact))
    product_df = star.dim_product
    product_p = store.stage("dim_product", cluster(product_df, PRODUCT_CLUSTER_KEYS, product_files(raw)))

    tables = {"fact_orders": fact, "dim_time": dim_time_df,
              "dim_user": store.read_pending(user_p, STAR_SCHEMAS["dim_user"]),
              "dim_product": store.read_pending(product_p, STAR_SCHEMAS["dim_product"])}
    # The report is computed once and stored; the gate reads the stored rows.
    gate_p = store.stage("constraint_report", audits.constraint_report(tables).coalesce(1))
    report = store.read_pending(gate_p)
    if strict_foreign_keys:
        audits.Q.require_no_violations(report)
    else:
        audits.Q.require_no_violations(report.where(F.col("constraint_name").startswith("pk_")))
    store.commit(quarantine_p, time_p, fact_p, user_p, product_p, gate_p)
    return {p.name: p.row_count for p in (fact_p, time_p, user_p, product_p)}


def published_star(spark: SparkSession, store: TableStore,
                   raw: RawTables | None = None) -> Star:
    """A star over the committed tables of ``store``.

    ``raw`` gives the raw tables as delivered (for checks that count repeated
    rows); by default the staging tables stand in for them.
    """
    tables = {t: store.read(t, STAR_SCHEMAS[t]) for t in STAR_TABLES}
    tables["staged_orders"] = store.read("staging/shop_orders", RAW_SCHEMAS["shop_orders"])
    return Star(raw if raw is not None else staged_raw(spark, store), orders_staged=False,
                tables=tables, row_counts={t: store.row_count(t) for t in STAR_TABLES})


def input_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """What identifies a delivery: its files, the star's definitions and, if the caller
    sets ``spark.cartlane.delivery``, that name."""
    named = spark.conf.get("spark.cartlane.delivery", "")
    files = sorted(delivered_files(spark, source_dir, RAW_TABLES).items())
    return hashlib.sha1(repr((DEFINITION_VERSION, named, files)).encode("utf-8")).hexdigest()


def delivered_files(spark: SparkSession, source_dir: str, tables) -> dict[str, str]:
    """Length, modification time and row count of each delivered file, by path.

    Row counts come from the files' footers; of delimited text only the rest is known.
    """
    paths = [raw_path(spark, source_dir, t) for t in tables]
    meta = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
            .select("path", "length", F.col("modificationTime").cast("double").alias("mtime")))
    footers = [p for p in paths if p.endswith(".parquet")]
    rows = {}
    if footers:
        counted = spark.read.schema("order_id long").parquet(*footers).groupBy(F.col("_metadata.file_path").alias("path")).count()
        rows = {r["path"].rsplit("/", 2)[-1] + r["path"].rsplit("/", 2)[-2]: r["count"] for r in counted.collect()}
    return {r.path: f"{r.length} {r.mtime} {rows.get(r.path.rsplit('/', 2)[-1] + r.path.rsplit('/', 2)[-2])}" for r in meta.collect()}


def run_warehouse_build(spark: SparkSession, source_dir: str, strict_foreign_keys: bool = False,
                        store: TableStore | None = None) -> tuple[TableStore, dict[str, int]]:
    """Stage the raw files of ``source_dir`` and build the star, in the folder's own store by default."""
    store = store or store_for(spark, source_dir)
    fingerprint = input_fingerprint(spark, source_dir)
    stage_raw(spark, RawTables(spark, source_dir), store)
    counts = build_star(spark, staged_raw(spark, store), store, strict_foreign_keys)
    store.mark("build_inputs", fingerprint)
    return store, counts


def ensure_warehouse(spark: SparkSession, source_dir: str) -> TableStore:
    """The store of a star built from the current raw files, building it if needed.

    The last build records a fingerprint of its input files; when the files
    are unchanged the published star is reused.
    """
    store = store_for(spark, source_dir)
    recorded = store.marked("build_inputs")
    if recorded and all(store.exists(t) for t in STAR_TABLES):
        if recorded == input_fingerprint(spark, source_dir):
            return store
    store, _ = run_warehouse_build(spark, source_dir)
    return store


# -- named jobs -------------------------------------------------------------------

def star_totals(store: TableStore) -> DataFrame:
    """Control totals per star table: rows, NULL values, and characters in all its text columns."""
    totals = []
    for table in STAR_TABLES:
        df = store.read(table, STAR_SCHEMAS[table])
        nulls = sum((F.col(c).isNull().cast("long") for c in df.columns), F.lit(0))
        length = sum((F.coalesce(F.length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"), F.lit(0))
        totals.append(df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                             F.coalesce(F.sum(nulls), F.lit(0)).alias("null_count"),
                             F.coalesce(F.sum(length), F.lit(0)).cast("long").alias("text_length")))
    return reduce(DataFrame.unionByName, totals)


def build_from_text(spark: SparkSession, text_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build the star from a delivery of delimited text files; control totals per star table.

    The whole build runs from the text: a value that does not fit its declared type fails it.
    Give a ``store`` to replace the tables of an earlier delivery from another folder.
    """
    return star_totals(run_warehouse_build(spark, text_dir, store=store)[0])


def stage_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six raw files with declared types into staging; rows per table."""
    store = store_for(spark, source_dir)
    stage_raw(spark, RawTables(spark, source_dir), store)
    register_tables(spark, store, "cartlane_staging", [f"staging/{t}" for t in RAW_TABLES])
    return spark.createDataFrame([(t, store.row_count(f"staging/{t}")) for t in RAW_TABLES],
                                 "table_name string, row_count bigint")


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole build from raw files to the four star tables; rows per star table."""
    store, counts = run_warehouse_build(spark, source_dir)
    register_tables(spark, store, "cartlane")
    return spark.createDataFrame([(t, counts[t]) for t in STAR_TABLES],
                                 "table_name string, row_count bigint")


def write_star_table(spark: SparkSession, source_dir: str, table: str, *others: str) -> DataFrame:
    """Derive star tables from the staged files, publish them again and read the first back.

    Primary keys are checked before anything is published. The fact is written with the
    quarantine of its rejected lines. A build that this call starts has already done all this.
    """
    names = (table, *others)
    before = {name: store_for(spark, source_dir).paths(name) for name in names}
    store = ensure_warehouse(spark, source_dir)
    if all(store.paths(name) == before[name] for name in names):
        raw = staged_raw(spark, store)
        star = Star(raw, orders_staged=True)
        pending: list[Pending] = []
        for name in names:
            if name == "fact_orders":
                pending += stage_fact(store, star, store.read("dim_time", STAR_SCHEMAS["dim_time"]))
            elif name == "dim_product":
                pending.append(store.stage(name, cluster(star.dim_product, PRODUCT_CLUSTER_KEYS, product_files(raw))))
            elif name == "dim_user":
                fact = store.read("fact_orders", STAR_SCHEMAS["fact_orders"])
                pending.append(store.stage(name, S.dim_user(star.staged_orders, fact)))
            else:
                pending.append(store.stage(name, star.dim_time))
        publish_checked(store, *pending)
    return store.read(table, STAR_SCHEMAS[table])


def publish_checked(store: TableStore, *pending: Pending) -> None:
    """Publish written tables together, unless one of them repeats its primary key or leaves it NULL."""
    for written in pending:
        if written.name in PRIMARY_KEYS:
            audits.Q.require_primary_key(store.read_pending(written), PRIMARY_KEYS[written.name], written.name)
    store.commit(*pending)


def write_clustered_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact clustered by customer and the products by department; read the fact back."""
    return write_star_table(spark, source_dir, "fact_orders", "dim_product").select(FACT_COLUMNS)


def layout_report(fact: DataFrame) -> DataFrame:
    """Rows and user_id / order_id ranges per file of a written fact."""
    return (fact.select("user_id", "order_id", F.col("_metadata.file_path").alias("file_path"))
            .groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min("user_id").alias("min_user_id"), F.max("user_id").alias("max_user_id"),
                 F.count_distinct("user_id").alias("users"),
                 F.min("order_id").alias("min_order_id"), F.max("order_id").alias("max_order_id")))


def layout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per written file of the clustered fact: rows and key ranges."""
    store = ensure_warehouse(spark, source_dir)
    return layout_report(store.read("fact_orders"))


# -- batch loads ------------------------------------------------------------------

def load_fact_batch(store: TableStore, star: Star, batch: str, batch_lines: DataFrame) -> bool:
    """Merge one batch of lines into ``fact_incremental``; skip a batch already loaded.

    Of each (order, product) pair the row of the smallest cart position stays. Stored rows
    are compared only where the batch holds lines of their order. The new rows are appended;
    only if one of them takes the place of a stored row is the table written anew. Rows that
    lose, stored ones included, go to ``fact_quarantine``. All this becomes visible together
    with the record of the batch.
    """
    if batch in store.loaded_batches("fact_batches"):
        return False
    columns = ["source", *FACT_COLUMNS]
    stored = store.read("fact_incremental", STORED_FACT)
    classified = S.classify_lines(batch_lines, star.orders_with_time).checkpoint()
    new = classified.where(F.col("reason").isNull() | (F.col("reason") == "repeated_pair")).select(columns)
    orders = new.select("order_id").distinct()
    rivals = join_dimension(stored, orders, "order_id", "left_semi").select(columns)
    pair = Window.partitionBy("order_id", "product_id").orderBy(
        F.col("add_to_cart_order").asc_nulls_last(), F.col("reordered").asc_nulls_last(), F.desc("stored"))
    ranked = (new.withColumn("stored", F.lit(False)).unionByName(rivals.withColumn("stored", F.lit(True)))
              .withColumn("rank", F.row_number().over(pair)).checkpoint())
    lost = ranked.where("rank > 1").withColumn("reason", F.lit("repeated_pair"))
    rejected = classified.where(F.col("reason") != "repeated_pair")
    refused = store.stage("fact_quarantine", reduce(DataFrame.unionByName, [
        df.select("source", "order_id", "product_id", "add_to_cart_order",
                  F.col("reordered").cast("int").alias("reordered"), "reason") for df in (lost, rejected)]))
    kept = ranked.where("rank = 1")
    if lost.where("stored").isEmpty():
        added = store.stage("fact_incremental", kept.where("NOT stored").select(columns))
        store.commit(appended=(added, refused), batch=("fact_batches", batch))
    else:
        others = join_dimension(stored, orders, "order_id", "left_anti").select(columns)
        whole = store.stage("fact_incremental", others.unionByName(kept.select(columns)))
        store.commit(whole, appended=(refused,), batch=("fact_batches", batch))
    return True


def read_incremental_fact(store: TableStore) -> DataFrame:
    """The fact as loaded so far."""
    return store.read("fact_incremental", STORED_FACT).select(FACT_COLUMNS)


def delivery_store(spark: SparkSession, source_dir: str, area: str) -> TableStore:
    """A store of its own for each delivery, so that new files never meet old batches."""
    return store_for(spark, source_dir, f"{area}-{input_fingerprint(spark, source_dir)[:12]}")


def fact_incremental_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load prior lines, then append train lines; rerunnable without duplicates."""
    raw = RawTables(spark, source_dir)
    star = Star(raw)
    store = delivery_store(spark, source_dir, "incremental")
    for batch, table in (("prior", "order_products_prior"), ("train", "order_products_train")):
        load_fact_batch(store, star, batch, S.order_lines(raw[table], batch))
    return read_incremental_fact(store)


# -- customer dimension merge ---------------------------------------------------------

STAT_COLUMNS = ["gap_orders", "gap_sum", "min_days", "max_days",
                "total_products", "reordered_products"]


def user_stats(staged_orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Additive per-user statistics: gap count, sum, min, max; lines and reorders.

    Every user with a known gap or a fact line has a row, so a later batch can
    complete a user that was not yet in the dimension.
    """
    gaps = S.user_gap_sums(staged_orders)
    reorders = S.user_reorder_stats(fact)
    return gaps.join(reorders, "user_id", "full").select("user_id", *STAT_COLUMNS)


def merge_user_stats(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two stat tables per user: counts and sums add, extremes combine."""
    o, n = old.alias("o"), new.alias("n")
    j = o.join(n, F.col("o.user_id") == F.col("n.user_id"), "full")

    def add(c):
        return (F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0)))

    def pick(fn, c):
        return fn(F.col(f"o.{c}"), F.col(f"n.{c}"))
    return j.select(
        F.coalesce(F.col("o.user_id"), F.col("n.user_id")).alias("user_id"),
        F.when(F.col("o.gap_orders").isNotNull() | F.col("n.gap_orders").isNotNull(),
               add("gap_orders")).alias("gap_orders"),
        F.when(F.col("o.gap_sum").isNotNull() | F.col("n.gap_sum").isNotNull(),
               add("gap_sum")).alias("gap_sum"),
        pick(F.least, "min_days").alias("min_days"),
        pick(F.greatest, "max_days").alias("max_days"),
        F.when(F.col("o.total_products").isNotNull() | F.col("n.total_products").isNotNull(),
               add("total_products")).alias("total_products"),
        F.when(F.col("o.reordered_products").isNotNull()
               | F.col("n.reordered_products").isNotNull(),
               add("reordered_products")).alias("reordered_products"))


def dim_user_from_user_stats(stats: DataFrame) -> DataFrame:
    """Customer rows for users with both a known gap and a fact line."""
    s = stats.where((F.col("gap_orders") > 0) & (F.col("total_products") > 0))
    return s.select(
        "user_id", F.col("gap_orders").cast("long").alias("total_orders"),
        trunc_div("gap_sum", "gap_orders").cast("int").alias("avg_days_between_orders"),
        "min_days", "max_days",
        frequency_category("gap_sum", "gap_orders").alias("frequency_category"),
        percent_reordered("reordered_products", "total_products").alias("percent_reordered"),
        reorder_category("reordered_products", "total_products").alias("reorder_category"),
    ).select(DIM_USER_COLUMNS)


def upsert_dim_user(store: TableStore, batch: str, batch_stats: DataFrame) -> bool:
    """Merge one batch of per-user statistics into ``user_stats`` and ``dim_user``.

    Only users in the batch are recomputed; other customer rows are carried
    over unchanged. A batch already merged is skipped.
    """
    if batch in store.loaded_batches("merged_batches"):
        return False
    old_stats = store.read("user_stats")
    touched = batch_stats.select("user_id")
    merged_touched = merge_user_stats(old_stats.join(touched, "user_id", "left_semi"),
                                      batch_stats)
    stats = old_stats.join(touched, "user_id", "left_anti").unionByName(merged_touched)
    old_dim = store.read("dim_user")
    dim = (old_dim.join(touched, "user_id", "left_anti")
           .unionByName(dim_user_from_user_stats(merged_touched)))
    stats_p = store.stage("user_stats", stats)
    dim_p = store.stage("dim_user", dim)
    store.commit(stats_p, dim_p, batch=("merged_batches", batch))
    return True


def dim_user_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build dim_user from prior orders, then merge the train and test orders in."""
    star = Star(RawTables(spark, source_dir))
    store = delivery_store(spark, source_dir, "user-merge")
    orders = star.staged_orders
    is_prior = F.col("eval_set") == "prior"
    prior_orders = orders.where(is_prior)
    later_orders = orders.where(~is_prior | F.col("eval_set").isNull())
    order_sets = orders.select("order_id", F.coalesce(is_prior, F.lit(False)).alias("__prior"))
    fact = star.fact_orders.join(order_sets, "order_id")
    if not store.exists("user_stats") or "initial" not in store.loaded_batches("merged_batches"):
        base = user_stats(prior_orders, fact.where(F.col("__prior")).drop("__prior"))
        stats_p = store.stage("user_stats", base)
        dim_p = store.stage("dim_user", dim_user_from_user_stats(store.read_pending(stats_p)))
        store.commit(stats_p, dim_p, batch=("merged_batches", "initial"))
    batch_stats = user_stats(later_orders, fact.where(~F.col("__prior")).drop("__prior"))
    upsert_dim_user(store, "train_and_test", batch_stats)
    return store.read("dim_user").select(DIM_USER_COLUMNS)


def register_tables(spark: SparkSession, store: TableStore, database: str = "cartlane",
                    tables=STAR_TABLES) -> list[str]:
    """Expose committed tables in the session catalog as ``<database>.<table>``.

    Each entry is an external Parquet table over the committed version, so
    ``spark.sql("SELECT ... FROM cartlane.fact_orders")`` reads the published
    star. Re-registering points the names at the latest versions. Only
    external entries are ever replaced, and removing an external entry never
    removes files; a managed table of the same name is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for table in tables:
        paths = store.paths(table)
        if len(paths) != 1:
            continue
        qualified = f"{database}.{table.split('/')[-1]}"
        if spark.catalog.tableExists(qualified):
            if spark.catalog.getTable(qualified).tableType != "EXTERNAL":
                raise ValueError(f"{qualified} exists and is not an external table")
            spark.sql(f"DROP TABLE {qualified}")
        spark.catalog.createTable(qualified, path=paths[0], source="parquet")
        names.append(qualified)
    return names
