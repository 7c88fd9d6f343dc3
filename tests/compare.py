"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import decimal
import math

import duckdb

from .conftest import TABLES


def duck_rows(sql: str, folder: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql, folder, ordered=False, tables=TABLES, require_rows=False):
    cols, expected = duck_rows(sql, folder, tables)
    got = spark_rows(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if require_rows:
        assert expected, "reference result is empty"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got]
        b = [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, b = normalise(got), normalise(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in Spark: {list(sa - sb)[:5]}; "
            f"only in reference: {list(sb - sa)[:5]}")
