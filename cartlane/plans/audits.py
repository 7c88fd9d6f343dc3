"""Load-time data checks, key audits and the star's publish gates.

Checks report and never stop a run; gates raise before anything is
published.
"""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators.star import Star
from ..session import warehouse_root
from ..sources.schemas import RAW_TABLES, STAR_TABLES, TEXT_LENGTHS
from ..sources.store import TableStore
from .context import derived_star, open_raw, open_star


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("found")).select(
        F.lit(name).alias("check_name"), "found")


def raw_quality_report(star: Star) -> DataFrame:
    """``(check_name, found)`` for each load-time check."""
    raw, staged = star.raw, star.staged_orders
    products = raw["products"]
    orders = staged.agg(
        F.count_if(F.col("days_since_prior_order").isNull()).alias("null_gaps"),
        F.count_if(~F.col("order_hour_of_day").between(0, 23)).alias("bad_hours"),
        F.count_if(~F.col("order_dow").between(0, 6)).alias("bad_weekdays"))
    checks = [
        orders.unpivot([], ["null_gaps", "bad_hours", "bad_weekdays"], "check_name", "found"),
        _count(products.where(Q.is_blank(F.col("product_name"))), "blank_product_names"),
        _count(Q.orphans(products, raw["aisles"], "aisle_id"), "orphan_product_aisles"),
        _count(Q.orphans(products, raw["departments"], "department_id"),
               "orphan_product_departments"),
        _count(Q.duplicate_keys(raw["order_products_prior"], ["order_id", "product_id"]),
               "repeated_prior_pairs"),
        _count(Q.duplicate_keys(star.order_time_map, ["order_id"]), "multi_time_orders"),
    ]
    return _union(checks)


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``(constraint_name, violations)`` for the star's primary and foreign keys.

    A primary key's violations are its NULL rows plus the rows beyond the
    first of each repeated value; a foreign key's are the child rows whose
    non-NULL value has no parent.
    """
    pks = Q.primary_key_audit({n: tables[n] for n in ("dim_time", "dim_user", "dim_product",
                                                      "fact_orders")})
    pk_rows = pks.select(F.concat(F.lit("pk_"), F.col("table_name")).alias("constraint_name"),
                         (F.col("null_rows") + F.col("extra_rows")).alias("violations"))
    fk_rows = Q.fact_key_profiles(tables).select("constraint_name", F.col("orphan_rows").alias("violations"))
    return pk_rows.unionByName(fk_rows)


def publish_gated_star(store: TableStore, tables: dict[str, DataFrame]) -> None:
    """Publish the star tables together, unless any constraint is violated.

    The tables are written first and checked as written. The report is stored in
    either case; a violation raises :class:`ConstraintViolation` and leaves the
    tables that were published before.
    """
    staged = [store.stage(name, df) for name, df in tables.items()]
    written = {p.name: store.read_pending(p, tables[p.name].schema) for p in staged}
    store.publish("constraint_report", constraint_report(written).coalesce(1))
    Q.require_no_violations(store.read("constraint_report"))
    store.commit(*staged)


def foreign_key_report(star: Star) -> DataFrame:
    """Orphan and NULL reference counts for every relationship."""
    raw, tables = star.raw, star.tables()
    lines = raw["order_products_prior"].select("order_id").unionByName(
        raw["order_products_train"].select("order_id"))
    parts = [
        Q.foreign_key_profile("fk_product_aisle", raw["products"], "products", "aisle_id",
                              raw["aisles"], "aisles", "aisle_id"),
        Q.foreign_key_profile("fk_product_department", raw["products"], "products",
                              "department_id", raw["departments"], "departments",
                              "department_id"),
        Q.foreign_key_profile("fk_line_order", lines, "order_products", "order_id",
                              star.staged_orders, "shop_orders", "order_id"),
    ]
    return _union([*parts, Q.fact_key_profiles(tables)])


# -- named queries ------------------------------------------------------------

def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every raw table as stored and of every star table."""
    star = open_star(spark, source_dir)
    tables = {t: star.raw[t] for t in RAW_TABLES}
    tables.update({t: star.tables()[t] for t in STAR_TABLES})
    return Q.row_counts(tables)


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in every column of every raw table, one pass per table."""
    star = derived_star(spark, source_dir)
    return _union([Q.null_counts(star.raw[t], t) for t in RAW_TABLES])


def blank_product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose name is NULL, empty or only spaces."""
    return Q.blank_names(derived_star(spark, source_dir).raw["products"])


def invalid_order_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders with a non-NULL hour outside 0-23."""
    return Q.out_of_range(derived_star(spark, source_dir).staged_orders, "order_hour_of_day", 0, 23)


def invalid_order_weekdays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders with a non-NULL weekday outside 0-6."""
    return Q.out_of_range(derived_star(spark, source_dir).staged_orders, "order_dow", 0, 6)


def duplicate_basket_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """(order, product) pairs listed more than once in the prior lines."""
    return Q.duplicate_keys(derived_star(spark, source_dir).raw["order_products_prior"],
                            ["order_id", "product_id"], "line_count")


def duplicate_order_time_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders mapped to more than one time row (empty when the map is sound)."""
    return Q.duplicate_keys(open_star(spark, source_dir).order_time_map, ["order_id"],
                            "time_rows")


def orphan_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows whose aisle or department does not exist."""
    raw = derived_star(spark, source_dir).raw
    return Q.orphan_products(raw["products"], raw["aisles"], raw["departments"])


def fact_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys missing from their dimension, once per fact row."""
    return Q.fact_orphan_keys(open_star(spark, source_dir).tables())


def primary_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and repeated values of every declared primary key."""
    star = open_star(spark, source_dir)
    tables = {t: star.raw[t] for t in ("departments", "aisles", "products", "shop_orders")}
    tables.update(star.tables())
    return Q.primary_key_audit(tables)


def foreign_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan and NULL references of every relationship."""
    return foreign_key_report(open_star(spark, source_dir))


def raw_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows found by each load-time check."""
    return raw_quality_report(open_star(spark, source_dir))


def star_constraint_gates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a star that meets every constraint, in an area of its own; violations
    per constraint, also when publishing was refused."""
    store = TableStore(spark, warehouse_root(spark, source_dir, "gated-star"))
    with suppress(Q.ConstraintViolation):
        publish_gated_star(store, open_star(spark, source_dir).tables())
    return store.read("constraint_report")


def overlong_text_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw text values that are longer than their column's declared length."""
    raw = open_raw(spark, source_dir)
    found = []
    for (table, key, column), declared in TEXT_LENGTHS.items():
        values = Q.overlong_values(raw[table], key, column, declared)
        if table == "shop_orders":  # orders are sent repeatedly
            values = values.distinct()
        found.append(values.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return _union(found)
