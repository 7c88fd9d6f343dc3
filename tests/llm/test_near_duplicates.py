import random
import re

from cartlane.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, n_shingles int, band string"


def brute_force(rows, size, percent):
    """Shingle sets compared pair by pair, and components by repeated merging."""
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and rows[i][0] is not None and rows[j][0] is not None and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group, strict=True)), key=str)


def family(rng, doc_id, count, length, changed):
    """Invented copies of one text, each with some words replaced."""
    base = [f"w{rng.randrange(5000)}" for _ in range(length)]
    return [(doc_id + i, " ".join(f"x{rng.random()}" if rng.random() < changed else w for w in base), i, "b") for i in range(count)]


def result(spark, rows, **kw):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), **kw).collect()), key=str)


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [r for k, (length, changed) in enumerate([(5, 0.05), (20, 0.03), (60, 0.04), (200, 0.05), (200, 0.045), (900, 0.04)]) for r in family(rng, 100 * k, 25, length, changed)]
    rows += [(1000 + i, t, None, None) for i, t in enumerate(["one", "ONE", "one two", "one\ttwo", "Été là", "été là", "été LÀ"])]
    assert result(spark, rows, words=2) == brute_force(rows, 2, 80)


def test_every_link_is_found_on_request(spark):
    """At 30%, most pairs share no band of registers; their rarest shingles still name them all."""
    rng = random.Random(6)
    rows = [r for k, (length, changed) in enumerate([(6, 0.12), (30, 0.14), (120, 0.15), (400, 0.155)]) for r in family(rng, 100 * k, 12, length, changed)]
    rows += [(900, None, 1, "a"), (901, "one", 1, "a"), (None, "one", 1, "a"), rows[3]]
    want = brute_force(rows, 2, 30)
    assert result(spark, rows, words=2, percent=30, every_link=True) == want
    assert result(spark, rows, words=2, percent=30) != want


def test_odd_rows(spark):
    rows = [(1, None, 1, "a"), (2, "", 1, "a"), (3, " \n ", None, None), (None, "a b c", 1, "a"), (5, "a b c", 1, "a"), (5, "a b c", 1, "a"), (4, "A b  c", 1, "a"), (6, "x y " * 40000, 1, "a"), (7, "p q r", 1, "a"), (7, "s t u", 1, "a")]
    assert result(spark, rows, words=2) == brute_force(rows, 2, 80)
    kept = {(r.doc_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {(1, True), (2, True), (3, True), (None, True), (5, False), (4, True), (6, True), (7, True)}


def test_empty_table(spark):
    assert result(spark, []) == []
