import math
import random
import zlib
from collections import Counter, defaultdict

from cartlane.llm import shards
from cartlane.llm.shards import assign_shards


def placed(spark, rows, shards):
    return assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string, piece int"), shards).collect()


def check(rows, found, shards):
    """Every row once, equal counts, slots without gaps; returns the shards of each text."""
    crc = lambda t: zlib.crc32((t or "").encode())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len((t or "").encode()) + 16, crc(t)) for i, t, *_ in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    homes = defaultdict(set)
    for r in found:
        homes[r.text_crc32].add(r.shard)
    return homes


def test_copies_stay_together(spark):
    """One text holds a third of all rows; others have two to forty copies."""
    rng = random.Random(7)
    texts = ["hot é"] * 1000 + [f"t{i}" for i in range(60) for _ in range(rng.randrange(2, 40))]
    texts += [f"single {i}" for i in range(3000 - len(texts))]
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)]
    homes = check(rows, placed(spark, rows, 20), 20)
    copies = Counter(zlib.crc32(t.encode()) for t in texts)
    cut = [t for t, n in copies.items() if len(homes[t]) > math.ceil(n / 150) + (n > 150)]
    assert len(cut) <= 1


def test_all_rows_linked(spark):
    rows = [(i, f"t{i // 2}", "s", 1) for i in range(800)]
    homes = check(rows, placed(spark, rows, 4), 4)
    assert sum(len(h) > 1 for h in homes.values()) < 200


def test_rounds_go_on_while_copies_come_together(spark, monkeypatch):
    """Full shards let few copies move in a round, so many rounds are needed."""
    rows = [(i, f"t{i // 2}", "s", 1) for i in range(800)]
    monkeypatch.setattr(shards, "ROUNDS", 1)
    homes = check(rows, placed(spark, rows, 4), 4)
    assert sum(len(h) > 1 for h in homes.values()) < 100


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "s", 1), (None, "a", "s", 1), (3, "b" * 100000, "s", 1), (3, "b" * 100000, "s", 1), (3, "c", "s", 1)]
    check(rows, placed(spark, rows, 40), 40)
    assert placed(spark, [], 40) == []
