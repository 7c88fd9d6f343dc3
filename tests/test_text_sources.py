"""Delimited text carries every value unchanged."""

import pytest

from cartlane.operators.quality import overlong_values
from cartlane.sources.raw import read_raw_csv, write_raw_csv
from cartlane.sources.schemas import RAW_SCHEMAS

#: Made-up product names that are hard to carry in delimited text.
NAMES = [" outer spaces ", "a;b", 'say "cheese"', '"', '""', '"quoted"', "two\nlines", "carriage\rreturn", "both\r\n", "\n", "back\\slash",
         'back\\"slash"', "\\", "tab\t", "  ", "#hash", "'single'", ";", 'a";"b', "é ß 漢字 🙂", "null", "NULL", "\\N", "x" * 5000, "﻿mark", " "]


@pytest.mark.parametrize("files", [1, 5])
def test_dirty_names_come_back_unchanged(spark, scratch, files):
    rows = [(i, name, None if i % 3 else i, 2) for i, name in enumerate(NAMES)] + [(100, None, 1, None), (None, "", None, None)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["products"]).repartition(files)
    write_raw_csv(df, f"{scratch}/products.csv", "products")
    found = {tuple(row) for row in read_raw_csv(spark, f"{scratch}/products.csv", "products").collect()}
    assert found == {tuple(value if value != "" else None for value in row) for row in rows}


def test_a_value_of_another_type_fails_the_read(spark, scratch):
    df = spark.createDataFrame([(1, "name", 2)], "product_id long, product_name string, aisle_id long")
    df.selectExpr("product_id", "product_name", "aisle_id", "'three' AS department_id").write.option("sep", ";").option("header", True).csv(f"{scratch}/bad.csv")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_raw_csv(spark, f"{scratch}/bad.csv", "products").collect()


def test_text_length_counts_utf16_units(spark):
    names = ["x" * 10, "x" * 11, "é" * 10, "🙂" * 5, "🙂" * 5 + " ", "🙂" * 6, None, ""]
    df = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    found = {(row.row_id, row.text_length) for row in overlong_values(df, "id", "name", 10).collect()}
    assert found == {(1, 11), (4, 11), (5, 12)}
