"""What each filter removes in every order in which several filters can be applied.

A document is known by the set of filters it fails. In all orders that begin with the same
filters, such a document goes at the same step, and these orders are neighbours in
alphabetical order. So its removal is counted at the two ends of that interval, and running
sums over all orders give the totals.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("documents", "good", "toxic")
AUDIT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions on a text that is not null, by filter.

    A: under 200 words. B: fewer than half of the words are distinct. C: over 3% of the
    characters are the letters A to Z. D: one of ``#$%&*|`` occurs.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals * 100 > F.length(text) * 3,
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(documents: DataFrame, labels: DataFrame, repeated: str = "E") -> DataFrame:
    """Documents, good and toxic ones for each ``part`` and set of failed filters.

    ``fails`` has bit i set if the i-th filter fails: those of :func:`text_failures`, then
    ``repeated``, which fails if a document of smaller doc_id has the same text.

    All copies of a text fail the same filters but for the last. So the first copies are
    counted beside all documents, and the difference are those that repeat a text; no task
    meets all copies of one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = documents.select(
        "doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
        sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text).values())), F.lit(0)).alias("fails"))
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    rows = judged.join(marks, "doc_id", "left").select(
        "digest", "doc_id", "part", "fails", F.lit(1).alias("documents"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")))
    fields = ["part", "fails", *MEASURES]
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *fields)).alias("first"))
    last_bit = 1 << len(text_failures(text))

    firsts = first.select(*(F.col(f"first.{c}").alias(c) for c in fields))
    repeats = rows.select("part", (F.col("fails") + last_bit).alias("fails"), *MEASURES).unionByName(
        firsts.select("part", (F.col("fails") + last_bit).alias("fails"), *((-F.col(c)).alias(c) for c in MEASURES)))
    return firsts.unionByName(repeats).groupBy("part", "fails").agg(*(F.sum(c).cast("long").alias(c) for c in MEASURES))


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """``(fails, step, first, end)``: orders in which a document that fails ``fails`` goes at ``step``.

    Orders are numbered alphabetically. Those that begin with a given prefix follow each
    other from the rank that the prefix's Lehmer code gives.
    """
    out = []
    for step in range(filters):
        length = factorial(filters - step - 1)
        for prefix in permutations(range(filters), step + 1):
            smaller = (value - sum(earlier < value for earlier in prefix[:i]) for i, value in enumerate(prefix))
            first = sum(digit * factorial(filters - i - 1) for i, digit in enumerate(smaller))
            passed = sum(1 << value for value in prefix[:-1])
            out += [(fails, step, first, first + length) for fails in range(1 << filters) if fails >> prefix[-1] & 1 and not fails & passed]
    return out


def _audit(filters: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Totals of one part, from a row for each set of failed filters."""
    orders = list(permutations(range(len(filters))))
    at = np.array(orders)
    fails, step, first, end = np.array(removal_intervals(len(filters))).T

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(filters), len(MEASURES)), dtype=np.int64)
        np.add.at(counts, rows["fails"].to_numpy(), rows[list(MEASURES)].to_numpy())
        change = np.zeros((len(orders) + 1, len(filters), len(MEASURES)), dtype=np.int64)
        np.add.at(change, (first, step), counts[fails])
        np.add.at(change, (end, step), -counts[fails])
        removed, good, toxic = np.moveaxis(change.cumsum(axis=0)[:-1], 2, 0)

        sets = np.arange(1 << len(filters))
        failing = np.array([counts[sets >> i & 1 == 1, 0].sum() for i in range(len(filters))])
        total = np.bincount(at.ravel(), removed.ravel(), len(filters)).astype(np.int64)
        return pd.DataFrame({
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(["".join(filters[i] for i in order) for order in orders], len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
            "kept": (counts[:, 0].sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[at] - removed).ravel(),
            "unique_fails": counts[1 << at, 0].ravel(),
            "good_lost": good.ravel(),
            "toxic_lost": toxic.ravel(),
            "shapley": total[at].ravel(),
        })

    return run


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """What happens at each step of every order of ``filters``, for each ``part``.

    ``counts`` is what :func:`failure_counts` returns: one row at most for each part and set
    of failed filters. ``filters`` names the filters by a letter each, in alphabetical order.

    Returns for each part, ``filter_order`` and ``step`` (from 1) the documents ``kept``
    after the step and ``removed`` at it; ``redundant``, those that fail its filter but went
    earlier; ``unique_fails``, those that fail no other filter; ``good_lost`` and
    ``toxic_lost`` among the removed; and ``shapley``, what its filter removes in all orders
    together.
    """
    return counts.groupBy("part").applyInPandas(_audit(filters), AUDIT)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Removals by five text filters, A to E, in all 120 orders and for each language.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``. See :func:`failure_counts` for the filters and
    :func:`audit_orders` for the columns.

    A null text is empty, and a null ``lang`` the part ''. A document without label, or with
    null ones, is neither good nor toxic; of several labels, one that says so is enough. A
    null doc_id comes after all others. Among rows of equal text and doc_id, one is the
    first and the others repeat it. Other columns are ignored; without documents there are
    no rows.
    """
    return audit_orders(failure_counts(documents, labels), "ABCDE")
