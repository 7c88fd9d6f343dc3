import random

import pytest

from cartlane.llm.repeats import remove_repeats, repeated_starts

SCHEMA = "doc_id long, text string, copy string, start int"


def brute_force(rows, length):
    """Each string of every distinct document looked up among those seen before."""
    documents = sorted({(r[0], r[1] or "") for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, out = set(), {}
    for doc_id, text in documents:
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id, text] = (doc_id, kept, len(data), sum(gone), spans)
    return sorted((out[r[0], r[1] or ""] for r in rows), key=str)


def result(spark, rows, **kw):
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA), **kw).collect()
    return sorted(((r.doc_id, bytes(r.kept_text), r.n_bytes, r.n_removed, r.n_spans) for r in found), key=str)


def corpus():
    """Invented texts that quote passages of each other, with periodic and non-ASCII ones."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randrange(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    quotes = [text(n) for n in (12, 20, 25, 40, 90, 300)]
    rows = [(i, text(rng.randrange(40)) + "".join(rng.choice(quotes)[rng.randrange(20) :] + text(rng.randrange(9)) for _ in range(rng.randrange(4))), "c", 1) for i in range(150)]
    rows += [(200, "a" * 400, None, None), (201, "ab" * 300, None, None), (202, "x" + "a" * 350, None, None), (203, None, None, None), (204, "", "", 0), (205, "short", "", 0), (None, quotes[4], "", 0), (206, quotes[5], "", 0), (206, quotes[5], "", 0)]
    return rows


@pytest.mark.parametrize("common", [50_000, 3])
def test_equals_brute_force(spark, common):
    rows = corpus()
    assert result(spark, rows, common=common) == brute_force(rows, 100)


def test_null_id_comes_first(spark):
    rows = [(0, "ab cd " * 40, None, None), (None, "ab cd " * 40, None, None), (-(2**40), "xy " * 60, None, None), (None, "xy " * 60, None, None)]
    assert result(spark, rows) == brute_force(rows, 100)


def test_empty_table(spark):
    assert result(spark, []) == []


def test_repeated_starts():
    found = repeated_starts([b"xabcabcy", b"abca", b"zzzzz"], 3)
    assert [f.tolist() for f in found] == [[4], [0, 1], [1, 2]]
