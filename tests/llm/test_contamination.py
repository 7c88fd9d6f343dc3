import random
import re

import pytest

from cartlane.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, benchmark, window):
    """Every window compared at every word position."""
    out = []
    for doc_id, text, *_ in documents:
        own, hit, items = words(text), set(), set()
        for item_id, item, *_ in benchmark:
            there = words(item)
            size = min(window, len(there))
            windows = {tuple(there[i : i + size]) for i in range(len(there) - size + 1)} if size and item_id is not None else ()
            for i in range(len(own)):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    items.add(str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(items)))
    return sorted(out, key=str)


@pytest.mark.parametrize("limit", [1 << 20, 400])
def test_equals_brute_force(spark, limit):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["of", "The", "été", "a1", "x", "y-z", "w"]) for _ in range(n))
    benchmark = [(i, text(n), "q") for i, n in enumerate([1, 2, 3, 5, 9, 10, 11, 12, 30, 30, 0])] + [(99, None, "q"), (None, "of the x", "q"), (3, text(14), "q")]
    documents = [(i, f"{text(rng.randrange(30))} {rng.choice(benchmark)[1] or ''}, {text(rng.randrange(400))}", 1, "r") for i in range(40)]
    documents += [(1, None, 1, "r"), (None, "", None, None), (3, "--- !", 1, None), documents[0]]
    found = find_contamination(spark.createDataFrame(documents, "doc_id long, text string, items int, spans string"), spark.createDataFrame(benchmark, "item_id long, text string, doc_id string"), window=10, benchmark_bytes=limit).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == brute_force(documents, benchmark, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b c")], none.schema)
    assert find_contamination(none, some).collect() == []
    assert [r.n_hit for r in find_contamination(some, none).collect()] == [0]
