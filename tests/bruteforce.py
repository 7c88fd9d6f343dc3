"""Plain-Python Apriori and rule enumeration, used to check the Spark miner."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations


def frequent(baskets: list[frozenset], min_support: Fraction) -> dict[tuple, int]:
    n = len(baskets)
    found: dict[tuple, int] = {}
    level = {}
    for b in baskets:
        for i in b:
            level[(i,)] = level.get((i,), 0) + 1
    level = {k: v for k, v in level.items() if v * min_support.denominator >= n * min_support.numerator}
    size = 1
    while level:
        found.update(level)
        size += 1
        cands = set()
        keys = sorted(level)
        for a in keys:
            for b in keys:
                if a[:-1] == b[:-1] and a[-1] < b[-1]:
                    c = a + (b[-1],)
                    if all(tuple(s) in level for s in combinations(c, size - 1)):
                        cands.add(c)
        counts = dict.fromkeys(cands, 0)
        for b in baskets:
            if len(b) < size:
                continue
            for c in cands:
                if b.issuperset(c):
                    counts[c] += 1
        level = {k: v for k, v in counts.items()
                 if v * min_support.denominator >= n * min_support.numerator}
    return found


def rules(itemsets: dict[tuple, int], n: int, min_lift=Fraction(1)) -> dict[tuple, tuple]:
    out = {}
    for items, n_ac in itemsets.items():
        if len(items) < 2:
            continue
        for k in range(1, len(items)):
            for a in combinations(items, k):
                c = tuple(x for x in items if x not in a)
                n_a, n_c = itemsets[a], itemsets[c]
                if n_ac * n * min_lift.denominator >= n_a * n_c * min_lift.numerator:
                    out[(a, c)] = (n_ac, n_a, n_c)
    return out
