"""Nearest neighbours from an inverted multi-index.

Vectors are cut in two halves, and each half is assigned to the nearest of a few
centroids of its own. The two centroids name a vector's cell. A query visits cells
by the summed distance to their centroids, nearest first, until they hold enough
vectors; only those are compared with it.

The number of cells grows with the square root of the table. Cells that share their
left centroid are compared together, in groups whose size the table's also sets, so
a query is sent to a group once, not to each of its cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved

#: Vectors the index is fitted on, and those among them that measure recall.
SAMPLE, TRIALS = 20_000, 300
#: Groups that share out the rows, the most rows of one, and the queries that meet them there.
GROUPS, GROUP_ROWS, GROUP_QUERIES = 256, 200_000, 50_000
#: Rows that are compared at once, and distances that this may take.
ROWS, STEP = 1_000, 1 << 18


class Codebooks(NamedTuple):
    """Centroids of both halves, and the share of all vectors a query must visit."""

    left: np.ndarray
    right: np.ndarray
    share: float

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of both halves to all centroids."""
        half = self.left.shape[1]
        parts = ((vectors[:, :half], self.left), (vectors[:, half:], self.right))
        left, right = (((v**2).sum(1)[:, None] - 2 * v @ c.T + (c**2).sum(1)) for v, c in parts)
        return left, right

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = self.distances(vectors)
        return left.argmin(1) * len(self.right) + right.argmin(1)


def _centroids(vectors: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """k-means, started from vectors spread over the sample."""
    distinct = np.unique(vectors, axis=0)
    out = distinct[np.linspace(0, len(distinct) - 1, min(count, len(distinct))).astype(int)]
    for _ in range(rounds):
        nearest = ((out**2).sum(1) - 2 * vectors @ out.T).argmin(1)
        size = np.bincount(nearest, minlength=len(out))
        total = np.stack([np.bincount(nearest, column, len(out)) for column in vectors.T], axis=1) if vectors.shape[1] else out
        out = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], out)
    return out


def visit(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells by summed distance, nearest first, until they hold ``wanted`` vectors."""
    a, b = np.argsort(left, kind="stable").tolist(), np.argsort(right, kind="stable").tolist()
    todo, cells, held = [(left[a[0]] + right[b[0]], 0, 0)], [], 0
    while todo and held < wanted:
        _, i, j = heappop(todo)
        cell = a[i] * len(right) + b[j]
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        if j + 1 < len(b):
            heappush(todo, (left[a[i]] + right[b[j + 1]], i, j + 1))
        if not j and i + 1 < len(a):
            heappush(todo, (left[a[i + 1]] + right[b[0]], i + 1, 0))
    return cells


def fit_codebooks(sample: np.ndarray, count: int, recall: float, centroids: int) -> Codebooks:
    """Centroids of the sample, and how much of it must be visited to find its own neighbours."""
    half = sample.shape[1] // 2
    books = Codebooks(_centroids(sample[:, :half], centroids), _centroids(sample[:, half:], centroids), 1.0)
    cells = books.cells(sample)
    sizes = np.bincount(cells, minlength=len(books.left) * len(books.right))
    seen = []
    for i, (left, right) in enumerate(zip(*books.distances(sample[:TRIALS]), strict=True)):
        apart = ((sample - sample[i]) ** 2).sum(1)
        apart[i] = np.inf
        order = visit(left, right, sizes, len(sample))
        held = np.zeros(len(sizes))
        held[order] = np.cumsum(sizes[order])
        seen += (held[cells[np.argsort(apart)[:count]]] / len(sample)).tolist()
    return books._replace(share=float(np.quantile(seen, recall)))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _with_cells(books: Codebooks) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = books.cells(_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], ["vec_id", "vector", "cell"])

    return run


def _with_visits(books: Codebooks, sizes: np.ndarray, wanted: float) -> Callable:
    """Add the cells each query visits: for each left centroid, the right ones."""

    def by_left(cells: list[int]) -> list[list[int]]:
        out: list[list[int]] = [[] for _ in books.left]
        for cell in cells:
            out[cell // len(books.right)].append(cell % len(books.right))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                visits = [by_left(visit(left, right, sizes, wanted)) for left, right in zip(*books.distances(_matrix(batch.column("vector"))), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array(visits, pa.list_(pa.list_(pa.int32())))], ["vec_id", "vector", "visits"])

    return run


class _Search:
    """The queries of one group, and the nearest vectors that each has found in it."""

    def __init__(self, count: int, cells: int, ids: np.ndarray, vectors: np.ndarray, visits: pa.Array) -> None:
        self.ids, self.vectors = ids, vectors
        self.length = (vectors**2).sum(axis=1)
        self.score = np.full((len(ids), count), np.inf)
        self.found = np.zeros((len(ids), count), dtype=np.int64)
        self.visits = np.zeros((len(ids), cells), dtype=bool)
        self.visits[np.repeat(np.arange(len(ids)), visits.value_lengths().to_numpy(zero_copy_only=False)), visits.flatten().to_numpy(zero_copy_only=False)] = True

    def compare(self, cells: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare rows, sorted by cell, with the queries that visit their cells.

        A matrix product rules out most rows. The margin covers its rounding, so that
        exact distances decide about all others.
        """
        asking = np.flatnonzero(self.visits[:, np.unique(cells)].any(axis=1))
        length, count = (vectors**2).sum(axis=1), self.score.shape[1]
        step = max(1, STEP // len(ids))
        for at in (asking[i : i + step] for i in range(0, len(asking), step)):
            apart = self.length[at][:, None] - 2 * self.vectors[at] @ vectors.T + length
            apart[~self.visits[at[:, None], cells] | (self.ids[at][:, None] == ids)] = np.inf
            limit = self.score[at, -1] ** 2
            if len(ids) > count:
                limit = np.minimum(limit, np.partition(apart, count - 1, axis=1)[:, count - 1])
            limit += 1e-9 * (self.length[at] + length.max())
            query, row = np.nonzero((apart <= limit[:, None]) & (apart < np.inf))
            exact = np.sqrt(((vectors[row] - self.vectors[at[query]]) ** 2).sum(axis=1))
            owner = np.append(query, np.repeat(np.arange(len(at)), count))
            score, found = np.append(exact, self.score[at]), np.append(ids[row], self.found[at])
            order = np.lexsort((found, score, owner))
            owner = owner[order]
            order = order[np.arange(len(owner)) - np.searchsorted(owner, owner) < count]
            self.score[at], self.found[at] = score[order].reshape(-1, count), found[order].reshape(-1, count)

    def result(self) -> pa.RecordBatch:
        query, place = np.nonzero(np.isfinite(self.score))
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(self.found[query, place]), pa.array(self.score[query, place])], ["query_id", "vec_id", "score"])


def _nearest(count: int, cells: int) -> Callable:
    """Nearest vectors of each query within each group.

    Rows arrive sorted by group, its queries first. Only the queries are held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, queries, search = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("left", "part", "block", "right")])
            right, keys[3] = keys[3].copy(), keys[3] >= 0
            cut = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [batch.num_rows]])
            for start, end in zip(cut[:-1], cut[1:], strict=True):
                rows = batch.slice(start, end - start)
                if group != (own := tuple(keys[:3, start])):
                    if search:
                        yield search.result()
                    group, queries, search = own, [], None
                if right[start] < 0:
                    queries.append(rows)
                    continue
                if queries:
                    asked = pa.Table.from_batches(queries).combine_chunks()
                    search, queries = _Search(count, cells, asked["vec_id"].to_numpy(), _matrix(asked["vector"].combine_chunks()), asked["rights"].combine_chunks()), []
                for at in range(start, end, ROWS) if search else ():
                    rows = batch.slice(at, min(ROWS, end - at))
                    search.compare(right[at : at + rows.num_rows], rows.column("vec_id").to_numpy(), _matrix(rows.column("vector")))
        if search:
            yield search.result()

    return run


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """One finite, non-zero vector for each ``vec_id``, all of the most common length."""
    vector = F.col("embedding").cast("array<float>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    found = embeddings.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), vector.alias("vector")).where(finite)
    size = found.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return found.where(F.size("vector") == (size["size"] if size else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_neighbours(embeddings: DataFrame, is_query: F.Column, count: int = 10, recall: float = 0.95, centroids: int | None = None) -> DataFrame:
    """The ``count`` vectors of smallest Euclidean distance found for each query.

    ``embeddings`` needs ``vec_id`` and ``embedding`` (an array of floats); ``is_query``
    is a condition on ``vec_id``. Every vector is indexed; the index is fitted on the
    ``SAMPLE`` ids of smallest hash, which also show how many cells a query must visit
    to find the share ``recall`` of its neighbours. Each half has ``centroids`` centroids,
    by default as many as the fourth root of 16 times the number of vectors, but 16 at least.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance in double
    precision; ties go to the smaller vec_id. A query has fewer rows only if there are
    fewer other vectors. Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do those of an uncommon length. If a vec_id has
    several rows, its smallest vector counts. Other columns are ignored.
    """
    vectors = saved(usable_vectors(embeddings))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    if not sample.num_rows:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    total = vectors.count()
    books = fit_codebooks(_matrix(sample.column("vector").combine_chunks()), count, recall, centroids or max(16, round((16 * total) ** 0.25)))

    placed = saved(vectors.mapInArrow(_with_cells(books), "vec_id long, vector array<float>, cell int"))
    sizes = np.zeros(len(books.left) * len(books.right), dtype=np.int64)
    for row in placed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    queries = vectors.where(is_query)
    blocks = F.lit(queries.count() // GROUP_QUERIES + 1)
    group_rows = min(total // GROUPS + 1, GROUP_ROWS)
    left, right = (F.col("cell") / len(books.right)).cast("int"), F.col("cell") % len(books.right)
    parts = F.element_at(F.array(*(F.lit(int(n) // group_rows + 1) for n in sizes.reshape(len(books.left), -1).sum(axis=1))), F.col("left") + 1)
    hashed = F.xxhash64("vec_id")

    rows = (
        placed.select(left.alias("left"), right.alias("right"), "vec_id", "vector")
        .select("left", F.pmod(hashed, parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "right", F.lit(None).cast("array<int>").alias("rights"), "vec_id", "vector")
    )
    wanted = max(books.share * total, count + 1)
    asked = (
        queries.mapInArrow(_with_visits(books, sizes, wanted), "vec_id long, vector array<float>, visits array<array<int>>")
        .select("vec_id", "vector", F.pmod(hashed, blocks).cast("int").alias("block"), F.posexplode("visits").alias("left", "rights"))
        .where(F.size("rights") > 0)
        .select("left", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "block", F.lit(-1).alias("right"), "rights", "vec_id", "vector")
    )
    group = ["left", "part", "block"]
    found = asked.unionByName(rows).repartition(*group).sortWithinPartitions(*group, "right").mapInArrow(_nearest(count, len(books.right)), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)
