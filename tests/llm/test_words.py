"""Hashes of byte ranges: equal for equal content only."""

import numpy as np
from pyspark.sql import functions as F

from cartlane.llm.byte_pairs import decode, encode, read_ranks
from cartlane.llm.contamination import find_contamination
from cartlane.llm.near_duplicates import near_duplicates
from cartlane.llm.words import span_hashes


def mirrored(size: int, letters: str) -> str:
    """A word whose n-th letter tells whether n has an odd number of bits."""
    return "".join(letters[i.bit_count() % 2] for i in range(size))


WORD, OTHER = mirrored(1024, "ab"), mirrored(1024, "ba")


def test_hashes_depend_on_content_only():
    data = np.random.default_rng(3).integers(0, 4, (1 << 24) + 5000).astype(np.uint8)
    for at in (0, 77, (1 << 24) - 50, (1 << 24) + 100):
        data[at : at + 60] = np.arange(60)
    start = np.array([0, 77, (1 << 24) - 50, (1 << 24) + 100, 1000, 0])
    end = start + [60, 60, 60, 60, 60, 61]
    hashes = span_hashes(data, start, end).tolist()
    assert len(set(hashes[:4])) == 1 and len(set(hashes)) == 3


def test_regular_words_stay_apart(spark):
    data = np.frombuffer((WORD + OTHER).encode(), dtype=np.uint8)
    one, other = span_hashes(data, np.array([0, 1024]), np.array([1024, 2048]))
    assert one != other
    docs = spark.createDataFrame([(1, WORD), (2, OTHER), (3, f"{WORD} {WORD}")], "doc_id long, text string").coalesce(1)
    ranks = read_ranks()
    decoded = decode(encode(docs, ranks), ranks).select("doc_id", F.col("decoded").cast("string")).collect()
    assert {tuple(r) for r in decoded} == {tuple(r) for r in docs.collect()}
    found = find_contamination(docs, spark.createDataFrame([("x", OTHER)], "item_id string, text string"), window=10)
    assert {r.doc_id: r.n_hit for r in found.collect()} == {1: 0, 2: 1, 3: 0}
    assert {r.component_id for r in near_duplicates(docs, words=2, percent=80).collect()} == {1, 2, 3}
