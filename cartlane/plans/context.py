"""Opening the raw tables, the star and the cube of one delivery folder.

Named queries read the published star: it is built once per set of raw
files (the build records a fingerprint of its inputs) and every later query
over the same files reads the stored, customer-clustered tables instead of
re-deriving them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..operators.cube import Cube
from ..operators.star import Star
from ..sources.raw import RawTables


def open_raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


def open_star(spark: SparkSession, source_dir: str) -> Star:
    """The published star of ``source_dir`` (built first when missing or stale)."""
    from . import warehouse
    store = warehouse.ensure_warehouse(spark, source_dir)
    return warehouse.published_star(spark, store, open_raw(spark, source_dir))


def derived_star(spark: SparkSession, source_dir: str) -> Star:
    """The star as one lazy plan over the raw files, nothing stored."""
    return Star(open_raw(spark, source_dir))


def open_cube(spark: SparkSession, source_dir: str) -> Cube:
    return Cube(open_star(spark, source_dir))
