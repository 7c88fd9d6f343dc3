"""Named streaming jobs: the raw line tables of a folder are read as a stream."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ..session import warehouse_root
from ..sources.store import TableStore
from ..streaming import ingest as I
from ..sources.schemas import RAW_TABLES
from .context import derived_star, open_star
from .warehouse import delivered_files

LINE_TABLES = {"prior": "order_products_prior", "train": "order_products_train"}


def line_paths(source_dir: str) -> dict[str, str]:
    """Stream paths of the two line tables (a glob names the single file)."""
    base = source_dir.rstrip("/")
    return {source: f"{base}/{table}.parq[u]et" for source, table in LINE_TABLES.items()}


def stream_store(spark: SparkSession, source_dir: str, area: str) -> TableStore:
    """The store and progress of the stream over the files that lie in the folder now.

    A stream goes on while its files are only added to. If a file it has read, or a
    table that its lines are joined to, was replaced, a new stream starts afresh.
    """
    base = TableStore(spark, warehouse_root(spark, source_dir, area))
    lines = delivered_files(spark, source_dir, LINE_TABLES.values())
    static = delivered_files(spark, source_dir, [t for t in RAW_TABLES if t not in LINE_TABLES.values()])
    last = json.loads(base.marked("inputs") or "{}")
    goes_on = last and last["static"] == static and last["lines"].items() <= lines.items()
    stream = last["stream"] if goes_on else uuid4().hex
    base.mark("inputs", json.dumps({"stream": stream, "static": static, "lines": lines}))
    return TableStore(spark, f"{base.root}/{stream}")


def streaming_fact_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both line tables into the fact; restartable from the checkpoint."""
    star = derived_star(spark, source_dir)  # only its orders are needed
    store = stream_store(spark, source_dir, "stream-ingest")
    I.run_fact_ingest(spark, line_paths(source_dir), star.orders_with_time, store)
    return store.read("fact_orders")


def streaming_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected streamed lines with the first reason that applies.

    Runs the ingest with its own checkpoint, so it never competes with a
    concurrently running fact ingest for the same stream state.
    """
    star = derived_star(spark, source_dir)  # only its orders are needed
    store = stream_store(spark, source_dir, "stream-quarantine")
    I.run_fact_ingest(spark, line_paths(source_dir), star.orders_with_time, store)
    return store.read("quarantine").select(I.QUARANTINE_COLUMNS)


def streaming_department_daypart_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running cube-line counts per department and part of day over the line stream."""
    star = open_star(spark, source_dir)
    store = stream_store(spark, source_dir, "stream-counts")
    I.run_daypart_counts(spark, line_paths(source_dir), star.orders_with_time, star.dim_user,
                         star.dim_product, star.dim_time, store)
    return store.read("department_daypart_counts")
