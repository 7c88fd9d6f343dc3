"""Declared schemas of the raw order files and of the star tables.

Ids are 64-bit integers, other whole numbers 32-bit, text is a string and the
reorder flag arrives as a 0/1 integer that is staged as a boolean.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Raw files as delivered, in file column order. ``reordered`` is the raw 0/1 integer.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "departments": _struct(("department_id", L), ("department", S)),
    "aisles": _struct(("aisle_id", L), ("aisle", S)),
    "products": _struct(("product_id", L), ("product_name", S), ("aisle_id", L),
                        ("department_id", L)),
    "shop_orders": _struct(("order_id", L), ("user_id", L), ("eval_set", S),
                           ("order_number", I), ("order_dow", I),
                           ("order_hour_of_day", I), ("days_since_prior_order", I)),
    "order_products_prior": _struct(("order_id", L), ("product_id", L),
                                    ("add_to_cart_order", I), ("reordered", I)),
    "order_products_train": _struct(("order_id", L), ("product_id", L),
                                    ("add_to_cart_order", I), ("reordered", I)),
}

#: The six raw tables in load order.
RAW_TABLES = tuple(RAW_SCHEMAS)

#: Field separator of each raw file when it arrives as delimited text.
CSV_SEPARATORS = {
    "departments": ";", "aisles": ";", "products": ";", "shop_orders": ";",
    "order_products_prior": ",", "order_products_train": ",",
}

#: Declared lengths of the raw text columns, in UTF-16 units, with each table's id column.
TEXT_LENGTHS = {
    ("departments", "department_id", "department"): 100,
    ("aisles", "aisle_id", "aisle"): 100,
    ("products", "product_id", "product_name"): 255,
    ("shop_orders", "order_id", "eval_set"): 10,
}

ORDER_COLUMNS = RAW_SCHEMAS["shop_orders"].fieldNames()
LINE_COLUMNS = RAW_SCHEMAS["order_products_prior"].fieldNames()

#: Star tables.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "fact_orders": _struct(("order_id", L), ("user_id", L), ("product_id", L),
                           ("order_number", I), ("add_to_cart_order", I),
                           ("reordered", B), ("days_since_prior_order", I),
                           ("time_id", I)),
    "dim_time": _struct(("time_id", I), ("order_hour_of_day", I), ("order_dow", I),
                        ("part_of_day_category", S), ("day_of_week_name", S)),
    "dim_user": _struct(("user_id", L), ("total_orders", L),
                        ("avg_days_between_orders", I), ("min_days", I), ("max_days", I),
                        ("frequency_category", S), ("percent_reordered", T.DecimalType(5, 2)),
                        ("reorder_category", S)),
    "dim_product": _struct(("product_id", L), ("product_name", S), ("aisle_id", L),
                           ("aisle", S), ("department_id", L), ("department", S)),
}

FACT_COLUMNS = STAR_SCHEMAS["fact_orders"].fieldNames()
DIM_USER_COLUMNS = STAR_SCHEMAS["dim_user"].fieldNames()
STAR_TABLES = ("fact_orders", "dim_time", "dim_user", "dim_product")

#: Declared primary keys (table -> key columns).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "departments": ("department_id",),
    "aisles": ("aisle_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "dim_time": ("time_id",),
    "dim_user": ("user_id",),
    "dim_product": ("product_id",),
    "fact_orders": ("order_id", "product_id"),
}
