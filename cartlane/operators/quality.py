"""Data-quality checks, key audits and publish gates.

Checks that list rows return them; audits return one row of counts per key
or relationship; gates raise. Every check is a Spark job: NULL counts for
all columns of a table are one aggregate pass, key checks group by the key, and orphan checks are anti joins on non-NULL keys (a NULL key is
never an orphan).
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir
from ..sources.schemas import PRIMARY_KEYS
from .joins import join_dimension, orphans


class ConstraintViolation(RuntimeError):
    """Raised by a gate when a key constraint does not hold."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)``, every row counted, one aggregate per table."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """``(table_name, column_name, null_count)`` for every column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count"))
             for c in df.columns]
    return counts.select(F.explode(F.array(*pairs)).alias("p")).select(
        F.lit(table).alias("table_name"), "p.column_name", "p.null_count")


def is_blank(c: Column) -> Column:
    """NULL, empty, or only spaces (empty after removing trailing spaces).

    Tabs and other white space count as characters.
    """
    return c.isNull() | (F.rtrim(c) == "")


def blank_names(products: DataFrame, name: str = "product_name") -> DataFrame:
    """Product rows whose name is missing or blank."""
    return products.where(is_blank(F.col(name))).select("product_id", name)


def out_of_range(df: DataFrame, col: str, low: int, high: int) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside ``[low, high]``; NULL is not reported."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.between(low, high))


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "count") -> DataFrame:
    """Key values held by more than one row, with the number of rows.

    NULLs group together, as in SQL ``GROUP BY``.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def orphan_products(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per (product, missing parent): ``parent`` is 'aisle' or 'department'."""
    cols = ["product_id", "product_name", "aisle_id", "department_id"]
    a = orphans(products, aisles, "aisle_id").select(F.lit("aisle").alias("parent"), *cols)
    d = orphans(products, departments, "department_id").select(
        F.lit("department").alias("parent"), *cols)
    return a.unionByName(d)


#: Foreign keys of the fact: (dimension label, fact column, dimension table).
FACT_FOREIGN_KEYS = (("user", "user_id", "dim_user"),
                     ("product", "product_id", "dim_product"),
                     ("time", "time_id", "dim_time"))


def fact_orphan_keys(star_tables: dict[str, DataFrame]) -> DataFrame:
    """``(dimension, key_value)`` once per fact row whose key has no dimension row.

    Missing keys are found on the rows counted per key. They then pick their fact rows,
    which are never gathered by key, however many share one.
    """
    fact = star_tables["fact_orders"]
    shared_dir(fact.sparkSession)
    parts = []
    for label, col, dim in FACT_FOREIGN_KEYS:
        missing = orphans(_key_counts(fact, col), star_tables[dim].select(col), col).select(col).checkpoint()
        rows = join_dimension(fact.select(col), missing, col, "left_semi")
        parts.append(rows.select(F.lit(label).alias("dimension"), F.col(col).cast("long").alias("key_value")))
    return _union(parts)


def _key_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per key value; a frequent key is counted before it is shuffled."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))


def key_profile(df: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    """NULL rows, repeated key values and extra rows for one declared key.

    A key of one column is grouped by it. For a longer key, rows that share its first
    column are compared where they lie together, as the products of an order do in a stored
    table; only those that lie apart are gathered.
    """
    if len(keys) == 1:
        found = _key_faults(df, keys)
    else:
        shared_dir(df.sparkSession)
        first, rows = keys[0], df.select(*keys)
        local = rows.mapInArrow(_faults_within_batches(keys), T.StructType(
            [df.schema[first], *(T.StructField(c, T.LongType()) for c in KEY_FAULTS)]))
        apart = local.where(F.col(first).isNotNull()).groupBy(first).count().where("count > 1").select(first).checkpoint()
        found = (join_dimension(local, apart, first, "left_anti").select(*KEY_FAULTS)
                 .unionByName(_key_faults(join_dimension(rows, apart, first, "left_semi"), keys)))
    return found.agg(F.lit(table).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"),
                     *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in KEY_FAULTS))


KEY_FAULTS = ("null_rows", "repeated_keys", "extra_rows")


def _key_faults(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """:data:`KEY_FAULTS` of each key value, from one grouping by the key."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    repeated = ~any_null & (F.col("__n") > 1)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).select(
        F.when(any_null, F.col("__n")).otherwise(0).alias("null_rows"),
        repeated.cast("long").alias("repeated_keys"),
        F.when(repeated, F.col("__n") - 1).otherwise(0).alias("extra_rows"))


def _faults_within_batches(keys: tuple[str, ...]):
    """A function for ``mapInArrow``: :data:`KEY_FAULTS` per value of the first key column and batch."""
    def judge(batches):
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(list(keys), use_threads=False).aggregate([([], "count_all")])
            n = groups["count_all"]
            null = reduce(pc.or_, [pc.is_null(groups[k]) for k in keys])
            repeated = pc.and_(pc.invert(null), pc.greater(n, 1))
            faults = (pc.if_else(null, n, 0), pc.cast(repeated, pa.int64()), pc.if_else(repeated, pc.subtract(n, 1), 0))
            per_first = pa.table([groups[keys[0]], *faults], [keys[0], *KEY_FAULTS]).group_by(
                keys[0], use_threads=False).aggregate([(c, "sum") for c in KEY_FAULTS])
            yield from per_first.select([keys[0], *(f"{c}_sum" for c in KEY_FAULTS)]).rename_columns(
                [keys[0], *KEY_FAULTS]).combine_chunks().to_batches()
    return judge


def primary_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Key profile of every table that has a declared primary key."""
    return _union([key_profile(df, name, PRIMARY_KEYS[name])
                   for name, df in tables.items() if name in PRIMARY_KEYS])


def foreign_key_profile(name: str, child: DataFrame, child_table: str, child_col: str,
                        parent: DataFrame, parent_table: str, parent_col: str) -> DataFrame:
    """Orphan rows (non-NULL, no parent) and NULL rows of one relationship.

    The parent's keys are made distinct and the child's rows are counted per
    key before the left join: repeated parent keys never multiply rows, and a
    frequent child key is one row.
    """
    keys = (parent.select(F.col(parent_col).alias("__pk")).where(F.col("__pk").isNotNull())
            .distinct().withColumn("__found", F.lit(True)))
    c = F.col(child_col)
    joined = _key_counts(child, child_col).join(keys, c == F.col("__pk"), "left")

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("__n"))), F.lit(0)).cast("long")
    return joined.agg(
        F.lit(name).alias("constraint_name"), F.lit(child_table).alias("child_table"),
        F.lit(child_col).alias("child_column"), F.lit(parent_table).alias("parent_table"),
        F.lit(parent_col).alias("parent_column"),
        rows_where(c.isNotNull() & F.col("__found").isNull()).alias("orphan_rows"),
        rows_where(c.isNull()).alias("null_rows"))


def fact_key_profiles(star_tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`foreign_key_profile` of all the fact's foreign keys, from one scan of the fact."""
    keys = F.explode(F.array(*(F.struct(F.lit(label).alias("label"), F.col(col).cast("long").alias("key"))
                               for label, col, _ in FACT_FOREIGN_KEYS)))
    fact = star_tables["fact_orders"]
    counts = fact.select(keys.alias("__k")).select("__k.*").groupBy("label", "key").agg(F.count(F.lit(1)).alias("__n"))
    # A relationship without rows is reported too.
    names = fact.sparkSession.createDataFrame(
        [(label, f"fk_fact_{label}", "fact_orders", col, dim, col, 0) for label, col, dim in FACT_FOREIGN_KEYS],
        "label string, constraint_name string, child_table string, child_column string, parent_table string, "
        "parent_column string, __n long")
    counts = counts.unionByName(names.select("label", F.lit(None).cast("long").alias("key"), "__n"))
    parents = _union([star_tables[dim].select(F.lit(label).alias("label"), F.col(col).cast("long").alias("key"))
                      .where(F.col("key").isNotNull()).distinct() for label, col, dim in FACT_FOREIGN_KEYS])
    found = counts.join(parents.withColumn("__found", F.lit(True)), ["label", "key"], "left").groupBy("label").agg(
        F.sum(F.when(F.col("key").isNotNull() & F.col("__found").isNull(), F.col("__n")).otherwise(0)).alias("orphan_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("__n")).otherwise(0)).alias("null_rows"))
    return found.join(F.broadcast(names.drop("__n")), "label").select(
        "constraint_name", "child_table", "child_column", "parent_table", "parent_column", "orphan_rows", "null_rows")


def require_no_violations(counts: DataFrame, name_col: str = "constraint_name",
                          value_col: str = "violations") -> None:
    """Raise :class:`ConstraintViolation` when any row has a non-zero count."""
    bad = counts.where(F.col(value_col) != 0).collect()
    if bad:
        detail = ", ".join(f"{r[name_col]}={r[value_col]}" for r in bad)
        raise ConstraintViolation(f"constraint gate failed: {detail}")


def require_not_null(df: DataFrame, cols: list[str], table: str = "table") -> None:
    """Raise when any of ``cols`` holds a NULL (one aggregate pass)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    bad = {c: counts[c] for c in cols if counts[c]}
    if bad:
        raise ConstraintViolation(f"{table}: NULL values in {bad}")


def require_primary_key(df: DataFrame, keys: tuple[str, ...], table: str = "table") -> None:
    """Raise on a NULL or repeated key value."""
    p = key_profile(df, table, tuple(keys)).first()
    if p.null_rows or p.repeated_keys:
        raise ConstraintViolation(
            f"{table} ({', '.join(keys)}): {p.null_rows} NULL rows, "
            f"{p.repeated_keys} repeated keys")


def require_foreign_key(child: DataFrame, parent: DataFrame, key: str,
                        parent_key: str | None = None, name: str = "foreign key") -> None:
    """Raise when a non-NULL child value has no parent row."""
    missing = orphans(child.select(key), parent, key, parent_key).limit(1).count()
    if missing:
        raise ConstraintViolation(f"{name}: child values without a parent in {key}")


def overlong_values(df: DataFrame, key: str, column: str, declared: int) -> DataFrame:
    """Values of a text column longer than declared: ``row_id``, ``text_length``, ``declared_length``.

    Length is counted in UTF-16 units: characters above U+FFFF count two.
    """
    length = (F.octet_length(F.encode(F.col(column), "UTF-16BE")) / 2).cast("int")
    return df.select(F.col(key).alias("row_id"), length.alias("text_length"),
                     F.lit(declared).alias("declared_length")).where(F.col("text_length") > declared)
