"""Join helpers that keep broadcasts bounded and survive skewed keys.

A side is broadcast only after its row count has been checked against a
limit. Beyond the limit the join shuffles, and keys that hold a large share
of the probe side (one grocery product can sit in most baskets) are split
off and joined against a broadcast of just their dimension rows, so no task
receives a hot key's rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension, in rows, that is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000

#: A key holding at least this share of the probe side is treated as hot.
#: At most 1 / HOT_KEY_SHARE keys can qualify, which bounds the hot broadcast.
HOT_KEY_SHARE = 0.002


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   known_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    ``known_rows`` is an exact count recorded when the table was written;
    without it the rows are counted (never estimated).
    """
    if known_rows is not None:
        return known_rows <= max_rows
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       known_rows: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when its row count is within ``max_rows``, else ``df``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, known_rows) else df


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Keys of ``df`` holding at least ``share`` of its rows (at most 1/share keys).

    Counting is a map-side-combined aggregate, so only one partial count per
    key and partition crosses the network.
    """
    total = df.count()
    floor = max(1, int(total * share))
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") >= floor).select(key))


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                   hot_share: float = HOT_KEY_SHARE, dim_rows: int | None = None) -> DataFrame:
    """Join a large ``fact`` to a dimension keyed by ``key`` (unique in ``dim``).

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A dimension
    within ``max_broadcast_rows`` is broadcast. A larger one is joined by
    shuffle, except for the fact's hot keys: their dimension rows (at most
    ``1 / hot_share``) are broadcast and their fact rows never shuffle.
    """
    if fits_broadcast(dim, max_broadcast_rows, dim_rows):
        return fact.join(F.broadcast(dim), key, how)
    hot = F.broadcast(hot_keys(fact, key, hot_share))
    hot_dim = F.broadcast(dim.join(hot, key, "left_semi"))
    fact_hot = fact.join(hot, key, "left_semi")
    fact_cold = fact.join(hot, key, "left_anti")
    return (fact_hot.join(hot_dim, key, how)
            .unionByName(fact_cold.join(dim, key, how)))


def not_in(child: DataFrame, parent: DataFrame, key: str,
           parent_key: str | None = None) -> DataFrame:
    """SQL ``child.key NOT IN (SELECT parent_key FROM parent)``.

    A NULL child key is never returned, and a NULL among the parent keys makes
    the result empty, as three-valued logic requires.
    """
    pk = parent_key or key
    if parent.where(F.col(pk).isNull()).limit(1).count() > 0:
        return child.limit(0)
    return orphans(child, parent, key, pk)


def orphans(child: DataFrame, parent: DataFrame, key: str,
            parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent row; NULL keys are not orphans."""
    pk = parent_key or key
    parent_keys = parent.select(F.col(pk).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull())
    return (child.where(F.col(key).isNotNull())
            .join(parent_keys, F.col(key) == F.col("__parent_key"), "left_anti"))
