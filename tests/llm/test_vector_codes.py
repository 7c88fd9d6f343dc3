"""Codes from cover trees equal plain Lloyd rounds over all vectors."""

import math

import numpy as np
import pytest

from cartlane.llm.vector_codes import assign_tree, encode_vectors, entry_sums, grow_tree


def plain_codes(vectors, parts, entries, rounds):
    """Exhaustive rounds on whole numbers, in the order of ids."""
    values = np.array([[math.floor(1024 * float(x)) for x in vector] for _, vector in sorted(vectors)])
    size = values.shape[1] // parts
    codes, error, books = [], 0, []
    for part in range(parts):
        points = values[:, part * size : (part + 1) * size]
        book = points[:entries].copy()
        for step in range(rounds + 1):
            apart = ((points[:, None] - book[None]) ** 2).sum(2)
            nearest = apart.argmin(1)
            if step < rounds:
                for entry in set(nearest.tolist()):
                    mine = points[nearest == entry]
                    book[entry] = mine.sum(0) // len(mine)
        codes.append(nearest)
        error += apart.min(1)
        books.append(book)
    ids = [vec_id for vec_id, _ in sorted(vectors)]
    return {i: ("".join(f"{c:02x}" for c in row), e) for i, row, e in zip(ids, np.stack(codes, 1).tolist(), error.tolist(), strict=True)}, books


def clustered(rows, size, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, size))
    return (centres[rng.integers(0, 9, rows)] + rng.normal(size=(rows, size)) * rng.choice([0, 0.01, 0.3], (rows, 1))).astype(np.float32)


@pytest.mark.parametrize("seed", range(4))
def test_tree_covers_its_points_and_assigns_them_exactly(seed):
    points = np.floor(clustered(500, 4, seed) * 1024).astype(np.int64)
    tree = grow_tree(points)
    assert np.array_equal(points[tree.order], tree.points)
    for (start, end, child, last), radius in zip(tree.nodes, tree.radius, strict=True):
        apart = np.sqrt(((tree.points[start:end] - tree.points[start]) ** 2).sum(1))
        assert apart.max() == pytest.approx(radius)
        if last > child:
            below = tree.nodes[child:last]
            assert below[0][0] == start and below[-1][1] == end and (below[1:, 0] == below[:-1, 1]).all()
    entries = np.concatenate([points[:30], points[:5]])  # ties go to the first copy
    nearest = ((tree.points[:, None] - entries) ** 2).sum(2).argmin(1)
    code = np.full(len(points), -1)
    for start, end, entry in assign_tree(tree, entries):
        for a, b, e in zip(start, end, entry, strict=True):
            assert (code[a:b] == -1).all()
            code[a:b] = e
    assert np.array_equal(code, nearest)
    sums = entry_sums(tree, entries)
    for entry in range(len(entries)):
        assert sums[entry].tolist() == [*tree.points[nearest == entry].sum(0), (nearest == entry).sum()]


def test_subtrees_are_assigned_whole():
    points = np.concatenate([np.random.default_rng(0).integers(0, 9, (200, 4)) + centre for centre in (0, 10_000)])
    ranges = list(assign_tree(grow_tree(points), np.array([[0] * 4, [10_000] * 4])))
    assert sum(len(start) for start, _, _ in ranges) < 10


def test_codes_equal_plain_rounds(spark):
    vectors = [(i * 3, v.tolist()) for i, v in enumerate(clustered(3000, 16))]
    rows = [(i, v, i % 5 or None, "x") for i, v in vectors]
    odd = [(1, None), (2, []), (4, [0.5] * 15 + [None]), (5, [0.5] * 15 + [math.nan]), (7, [math.inf] + [0.5] * 15), (8, [1.0, 2.0])]
    rows += [(i, v, 1, "x") for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    coded, books = encode_vectors(table.repartition(6), keep=("label",), entries=40)
    expected, expected_books = plain_codes(vectors, 4, 40, 4)
    found = coded.collect()
    assert {row.vec_id: (row.code, row.error) for row in found} == expected
    assert all(row.label == (row.vec_id % 5 or None) for row in found)
    assert all(np.array_equal(a, b) for a, b in zip(books, expected_books, strict=True))


def test_few_equal_and_huge_vectors(spark):
    rows = [(3, [1e30] * 8), (1, [0.0] * 8), (1, [0.0] * 8), (None, [0.25] * 8)]
    coded, books = encode_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted((row.vec_id or 0, row.code, row.error) for row in coded.collect()) == [
        (0, "03030303", 0), (1, "00000000", 0), (1, "00000000", 0), (3, "02020202", 0)]
    assert [len(book) for book in books] == [4] * 4


def test_without_vectors(spark):
    coded, books = encode_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.collect() == [] and books == []
