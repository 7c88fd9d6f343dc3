"""Intermediate tables of the corpus jobs, written where every executor can read them."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from ..session import shared_dir


def saved(table: DataFrame) -> DataFrame:
    """Write a table to a new folder below the shared one, and read it from there.

    What follows no longer depends on the steps before, so a lost executor costs
    only its own tasks. The folder is never reused; clear it between runs.
    """
    spark = table.sparkSession
    path = f"{shared_dir(spark)}/corpus/{uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
