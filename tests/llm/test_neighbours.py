import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlane.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int, cell string"


def brute_force(rows, count):
    """Every query against every usable vector."""
    vectors = {}
    for i, v, *_ in rows:
        if i is not None and v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v) and any(v):
            vectors[i] = min(vectors.get(i, v), v)
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], dtype=np.float32).astype(np.float64)
    out = {}
    for i, v in zip(ids, matrix, strict=True):
        if i % 10 == 0:
            apart = np.sqrt(((matrix - v) ** 2).sum(1))
            out[int(i)] = [(int(ids[j]), float(apart[j])) for j in np.lexsort((ids, apart)) if ids[j] != i][:count]
    return out


def result(spark, rows, **kw):
    out = {}
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, **kw).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def corpus(count):
    """Invented clusters, with one vector that is repeated often."""
    rng = random.Random(12)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.4))) for x in rng.choice(centres)], 1, "c") for i in range(1500)]
    return [(i, rows[0][1], 1, "c") if i % 3 == 0 else r for i, r in enumerate(rows)]


@pytest.mark.parametrize("group", [50_000, 40])
def test_recall_and_scores(spark, monkeypatch, group):
    monkeypatch.setattr(neighbours, "GROUP_ROWS", group)
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", group)
    monkeypatch.setattr(neighbours, "STEP", group)
    rows = corpus(1500)
    want, found = brute_force(rows, 10), result(spark, rows)
    assert found.keys() == want.keys() and all(len(f) == 10 for f in found.values())
    hits = sum(len(set(found[q]) & set(want[q])) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    assert result(spark, rows, recall=1.0, centroids=1) == want


def test_odd_rows(spark):
    one = [1.0] + [0.0] * 7
    rows = [(0, one, 1, "c"), (0, one, 1, "c"), (1, one, None, None), (2, None, 1, "c"), (3, [0.0] * 8, 1, "c"), (4, [None, *one[1:]], 1, "c"), (5, [float("nan"), *one[1:]], 1, "c"), (6, [float("inf"), *one[1:]], 1, "c"), (7, [1.0], 1, "c"), (8, [], 1, "c"), (None, one, 1, "c"), (10, [0.5] * 8, 1, "c")]
    assert result(spark, rows) == brute_force(rows, 10)
    assert result(spark, []) == {} == result(spark, rows[:1])
