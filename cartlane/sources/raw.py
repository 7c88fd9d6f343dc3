"""Typed reads of the six raw order files.

A value that does not fit its declared type fails the read instead of turning
into NULL: Parquet columns of another type are cast with a guard that raises,
and delimited text is parsed in ``FAILFAST`` mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists
from .schemas import CSV_SEPARATORS, RAW_SCHEMAS, RAW_TABLES


def _guarded_cast(col: str, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``col`` to ``target``, raising on any non-NULL value that does not fit or changes."""
    c = F.col(col)
    if source == target:
        return c
    cast = c.try_cast(target)
    changed = c.isNotNull() & cast.isNull()
    if isinstance(source, T.NumericType) and isinstance(target, T.NumericType):
        changed |= cast.cast(source) != c  # 15.7 would become 15
    return F.when(changed,
                  F.raise_error(F.concat(F.lit(f"malformed value in {col}: "),
                                         c.cast("string")))).otherwise(cast).alias(col)


def enforce_schema(df: DataFrame, schema: T.StructType, table: str = "") -> DataFrame:
    """Select the declared columns with their declared types, failing on bad values.

    Missing columns are an error. Columns already of the declared type pass
    through untouched, so Catalyst keeps the scan's pushdown and pruning.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{table or 'table'} lacks declared columns {missing}")
    return df.select([_guarded_cast(f.name, present[f.name], f.dataType)
                      for f in schema.fields])


def raw_path(spark: SparkSession, source_dir: str, table: str) -> str:
    """Where a table was delivered: ``<table>.parquet``, or else ``<table>.csv``."""
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    text = path.removesuffix(".parquet") + ".csv"
    return text if not path_exists(spark, path) and path_exists(spark, text) else path


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table, stored as Parquet or as delimited text."""
    path = raw_path(spark, source_dir, table)
    if path.endswith(".csv"):
        return checked_flags(read_raw_csv(spark, path, table))
    return checked_flags(enforce_schema(spark.read.parquet(path), RAW_SCHEMAS[table], table))


def checked_flags(df: DataFrame) -> DataFrame:
    """Fail on a ``reordered`` flag that is neither 0 nor 1, if there is one."""
    if "reordered" not in df.columns:
        return df
    flag = F.col("reordered")
    bad = F.raise_error(F.concat(F.lit("malformed value in reordered: "), flag.cast("string")))
    return df.withColumn("reordered", F.when(~flag.isin(0, 1), bad).otherwise(flag))


#: How text values are quoted. Line breaks within quotes belong to the value.
TEXT_FORMAT = {"header": "true", "encoding": "UTF-8", "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_raw_csv(spark: SparkSession, path: str, table: str, sep: str | None = None,
                 quote: str = '"') -> DataFrame:
    """Read one raw table delivered as delimited UTF-8 text with a header row.

    Columns are taken by position with the declared schema; an empty field is
    NULL and a malformed value fails the read (``FAILFAST``). Values may be quoted, a quote
    within them doubled; with ``quote=""`` quotes are ordinary characters.

    A table with text columns may hold line breaks, so each of its files is read by one
    task: deliver a large one in several files. Files of numbers are split as usual.
    """
    return (spark.read.schema(RAW_SCHEMAS[table])
            .options(**text_options(table, sep, quote)).csv(path))


def text_options(table: str, sep: str | None = None, quote: str = '"') -> dict[str, str]:
    """Reader options for one raw table as delimited text; malformed values fail the read."""
    text = any(field.dataType == T.StringType() for field in RAW_SCHEMAS[table])
    return {**TEXT_FORMAT, "sep": sep or CSV_SEPARATORS[table], "mode": "FAILFAST", "quote": quote,
            "multiLine": str(bool(text and quote)).lower()}


def write_raw_csv(df: DataFrame, path: str, table: str) -> None:
    """Write one raw table as delimited text that :func:`read_raw_csv` reads back unchanged.

    NULL and the empty string both become an empty field, which is read as NULL.
    """
    columns = [F.when(F.col(field.name) != "", F.col(field.name)).alias(field.name)
               if field.dataType == T.StringType() else F.col(field.name) for field in RAW_SCHEMAS[table]]
    (df.select(columns).write.options(**TEXT_FORMAT).option("sep", CSV_SEPARATORS[table])
     .option("quoteAll", "false").csv(path))


class RawTables:
    """Lazy, typed access to the six raw tables of one delivery folder."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in RAW_SCHEMAS:
            raise KeyError(table)
        if table not in self._frames:
            self._frames[table] = read_raw(self.spark, self.source_dir, table)
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in RAW_SCHEMAS:
            raise AttributeError(table)
        return self[table]

    def items(self):
        return [(t, self[t]) for t in RAW_TABLES]

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "RawTables":
        """Wrap already-loaded frames, enforcing the declared schemas."""
        typed = {t: enforce_schema(df, RAW_SCHEMAS[t], t) for t, df in frames.items()}
        return cls(spark, "", typed)


def read_query(spark: SparkSession, query: str, url: str | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """The result of a SQL query as a DataFrame.

    Without ``url`` the query runs in this session (for example over tables
    registered with :func:`cartlane.plans.warehouse.register_tables`). With a
    JDBC ``url`` it runs in an outside database; give a numeric
    ``partition_column`` and bounds so the read is split across tasks
    instead of arriving through one connection.
    """
    if url is None:
        return spark.sql(query)
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) AS q"))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
