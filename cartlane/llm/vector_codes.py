"""Short codes for vectors: each part of a vector is replaced by the nearest codebook entry.

Codebooks are fitted by Lloyd's rounds over cover trees. Each task arranges its vectors in
trees whose nodes know their radius and, by cumulative sums, the sum of all vectors below.
If the triangle inequality shows that one entry is nearest to all of a node's vectors, they
are assigned at once; only other nodes are opened. All arithmetic is on whole numbers, so
the result does not depend on how vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import saved

#: Vectors of one set of trees.
TREE_ROWS = 1024
#: Whole numbers that one unit of a component is divided into.
UNITS = 1024


class Tree(NamedTuple):
    """A cover tree over the rows of ``points``, which are sorted so that each node's are together.

    Columns of ``nodes``: first and last + 1 row of the node, first and last + 1 of its child
    nodes. A node's first row is its centre, and ``radius`` the distance to its farthest row.
    """

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray
    radius: np.ndarray


def grow_tree(points: np.ndarray) -> Tree:
    """Arrange points so that the centres of a node's children are over half its radius apart."""
    values = points.astype(np.float64)
    squares = (values**2).sum(1)
    apart = np.sqrt(np.maximum(squares[:, None] - 2 * values @ values.T + squares, 0))
    order = np.arange(len(points))
    nodes, radius, opened = [[0, len(points), 0, 0]], [], [True]
    for at, (start, end, *_) in enumerate(nodes):  # grows while it is read
        rest = order[start:end]
        radius.append(float(apart[rest[0], rest].max()))
        if not opened[at] or not radius[at]:
            continue
        groups = []
        while len(rest):
            near = apart[rest[0], rest] <= radius[at] / 2
            groups.append(rest[near])
            rest = rest[~near]
        # The centre's group stays first. Points near no other form one node without children.
        close = groups[:1] + [group for group in groups[1:] if len(group) > 1]
        alone = [group for group in groups[1:] if len(group) == 1]
        if len(close) == 1 and len(close[0]) == 1:
            continue
        nodes[at][2:] = len(nodes), len(nodes) + len(close) + bool(alone)
        for group in [*close, *([np.concatenate(alone)] if alone else [])]:
            order[start : start + len(group)] = group
            nodes.append([start, start := start + len(group), 0, 0])
        opened += [True] * len(close) + [False] * bool(alone)
    return Tree(points[order], order, np.array(nodes, dtype=np.int64), np.array(radius))


def _squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances; all steps stay below 2^53."""
    a, b = points.astype(np.float64), entries.astype(np.float64)
    return (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)


def assign_tree(tree: Tree, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row ranges and the entry nearest to all their points, ties to the lower index."""
    todo = np.zeros(1, dtype=np.int64)
    single = []
    while len(todo):
        start, end, child, last = tree.nodes[todo].T
        squared = _squared(tree.points[start], entries)
        nearest = squared.argmin(1)
        first = squared[np.arange(len(todo)), nearest]
        squared[np.arange(len(todo)), nearest] = np.inf
        # A margin far above the error of the roots keeps close cases open.
        gap = np.sqrt(squared.min(1)) * (1 - 1e-9) - np.sqrt(first)
        sure = (tree.radius[todo] == 0) | (gap > 2 * tree.radius[todo] * (1 + 1e-9))
        yield start[sure], end[sure], nearest[sure]
        inner = ~sure & (last > child)
        single += [np.arange(a, b) for a, b in zip(start[~sure & ~inner], end[~sure & ~inner], strict=True)]
        todo = np.concatenate([np.arange(a, b) for a, b in zip(child[inner], last[inner], strict=True)]) if inner.any() else todo[:0]
    if single:
        rows = np.concatenate(single)
        yield rows, rows + 1, _squared(tree.points[rows], entries).argmin(1)


def entry_sums(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """For each entry the sum of the points assigned to it and, in the last column, their number."""
    below = np.zeros((len(tree.points) + 1, tree.points.shape[1] + 1), dtype=np.int64)
    np.cumsum(np.pad(tree.points.astype(np.int64), ((0, 0), (0, 1)), constant_values=1), axis=0, out=below[1:])
    out = np.zeros((len(entries), below.shape[1]), dtype=np.int64)
    for start, end, nearest in assign_tree(tree, entries):
        np.add.at(out, nearest, below[end] - below[start])
    return out


def _parts(size: int, parts: int) -> list[slice]:
    return [slice(size * i // parts, size * (i + 1) // parts) for i in range(parts)]


def whole_numbers(column: pa.Array, parts: int) -> np.ndarray:
    """Components as integers. They are held within a bound that keeps all distances exact."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = flat.reshape(len(column), -1)
    bound = isqrt(2**53 // (4 * max(-(-values.shape[1] // parts), 1)))
    with np.errstate(over="ignore"):
        return np.clip(np.floor(values * UNITS), -bound, bound).astype(np.int64)


TREE_FIELDS = ("points", "nodes", "radius", "row_order")


def _grow(parts: int, names: list[str]) -> Callable:
    """For ``mapInArrow``: one row for each block of vectors, with a tree for each part."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        values = whole_numbers(rows["vector"].combine_chunks(), parts)
        trees = [grow_tree(values[:, part]) for part in _parts(values.shape[1], parts)]
        packed = [{
            "points": tree.points.astype(np.int32).tobytes(), "nodes": tree.nodes.astype(np.int32).tobytes(),
            "radius": tree.radius.tobytes(), "row_order": tree.order.astype(np.int32).tobytes()} for tree in trees]
        kept = [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows[name].combine_chunks()) for name in names]
        tree_type = pa.struct([(name, pa.binary()) for name in TREE_FIELDS])
        return pa.RecordBatch.from_arrays([*kept, pa.array([packed], pa.list_(tree_type))], [*names, "trees"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ROWS):
                held.append(batch.slice(start, TREE_ROWS))
                if sum(b.num_rows for b in held) >= TREE_ROWS:
                    yield block(pa.Table.from_batches(held))
                    held = []
        if held:
            yield block(pa.Table.from_batches(held))

    return run


def _trees(batch: pa.RecordBatch, row: int) -> Iterator[Tree]:
    for tree in batch.column("trees")[row].as_py():
        order = np.frombuffer(tree["row_order"], dtype=np.int32)
        yield Tree(
            np.frombuffer(tree["points"], dtype=np.int32).reshape(len(order), -1), order,
            np.frombuffer(tree["nodes"], dtype=np.int32).reshape(-1, 4), np.frombuffer(tree["radius"]))


def _sum_up(books: list[np.ndarray]) -> Callable:
    """For ``mapInArrow``: a task's sums for each codebook entry that is used."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), book.shape[1] + 1), dtype=np.int64) for book in books]
        for batch in batches:
            for row in range(batch.num_rows):
                for total, tree, book in zip(sums, _trees(batch, row), books, strict=True):
                    total += entry_sums(tree, book)
        for part, total in enumerate(sums):
            used = np.flatnonzero(total[:, -1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), part), pa.int32()), pa.array(used, pa.int32()), pa.array(list(total[used]), pa.list_(pa.int64()))], ["part", "entry", "sums"])

    return run


def _encode(books: list[np.ndarray], names: list[str]) -> Callable:
    """For ``mapInArrow``: the code of each vector and its squared distance to what the code stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes, error = [], 0
                for tree, book in zip(_trees(batch, row), books, strict=True):
                    code = np.zeros(len(tree.points), dtype=np.int64)
                    for start, end, nearest in assign_tree(tree, book):
                        size = end - start
                        rows = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
                        code[rows] = np.repeat(nearest, size)
                    far = ((tree.points.astype(np.int64) - book[code]) ** 2).sum(1)
                    back = np.argsort(tree.order)
                    codes.append(code[back])
                    error += far[back]
                text = ["".join(f"{c:02x}" for c in row_codes) for row_codes in np.stack(codes, axis=1).tolist()]
                kept = [batch.column(name)[row].values for name in names]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(text), pa.array(error, pa.int64())], [*names, "code", "error"])

    return run


def fit_codebooks(trees: DataFrame, books: list[np.ndarray], rounds: int) -> list[np.ndarray]:
    """Move each entry to the mean of its vectors, rounded down, ``rounds`` times.

    An entry without vectors stays. Only sums of the entries reach the driver.
    """
    for _ in range(rounds):
        found = trees.select("trees").mapInArrow(_sum_up(books), "part int, entry int, sums array<long>")
        width = max(book.shape[1] for book in books) + 1
        totals = found.groupBy("part", "entry").agg(*(F.sum(F.get("sums", F.lit(i))).alias(f"sum{i}") for i in range(width))).collect()
        books = [book.copy() for book in books]
        for part, entry, *sums in totals:
            *sums, count = [value for value in sums if value is not None]
            books[part][entry] = [value // count for value in sums]
    return books


def encode_vectors(embeddings: DataFrame, keep: tuple[str, ...] = (), parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks they refer to.

    ``embeddings`` needs ``vec_id`` and ``embedding`` (an array of numbers), and the columns
    named by ``keep``. A component x counts as the integer floor(1024 x). Vectors are cut in
    ``parts`` equal parts; the codebook of each starts as that part of the ``entries``
    vectors of smallest vec_id (256 at most) and is fitted in ``rounds`` rounds over all vectors.

    Returns ``vec_id``, the columns of ``keep``, ``code`` (for each part the index of its
    nearest entry, two hexadecimal digits) and ``error`` (squared distances summed over parts).
    Ties go to the lower index.

    Vectors that are null or hold null or non-finite components are left out, and so are
    those of an uncommon length. Repeated rows are all encoded; rows whose vec_id is null
    never start a codebook, unless all are. Components beyond about 10,000 count as that
    bound. With fewer vectors than entries, codebooks are shorter; without any there are no
    rows and no codebooks. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    columns = {"vec_id": F.col("vec_id").cast("long")} | {f"kept_{name}": F.col(name) for name in keep}
    usable = embeddings.select(*(c.alias(name) for name, c in columns.items()), vector.alias("vector")).where(finite & (F.size("vector") > 0))
    length = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.where(F.size("vector") == (length["size"] if length else 0))

    first = usable.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()
    fields = [field for field in usable.schema if field.name != "vector"]
    tree_type = T.ArrayType(T.StructType([T.StructField(name, T.BinaryType()) for name in TREE_FIELDS]))
    out_type = T.StructType([*fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    names = [field.name for field in fields]
    books: list[np.ndarray] = []
    if length:
        seeds = whole_numbers(first["vector"].combine_chunks(), parts)
        books = [seeds[:, part] for part in _parts(seeds.shape[1], parts)]
    blocks = T.StructType([*(T.StructField(field.name, T.ArrayType(field.dataType)) for field in fields), T.StructField("trees", tree_type)])
    trees = saved(usable.mapInArrow(_grow(parts, names), blocks))
    if books:
        books = fit_codebooks(trees, books, rounds)
    coded = trees.mapInArrow(_encode(books, names), out_type)
    return coded.select("vec_id", *(F.col(f"kept_{name}").alias(name) for name in keep), "code", "error"), books
