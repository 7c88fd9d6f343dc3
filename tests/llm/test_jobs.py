"""Every column of the named corpus jobs, compared with plain Python on small tables."""

import base64
import hashlib
import math
import os
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cartlane.llm import jobs

from ..conftest import data_dir

FOLDER = "sf0.001"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Splits a text into pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def tables(spark):
    def read(name):
        return {row[0]: row for row in spark.read.parquet(f"{data_dir(FOLDER)}/{name}.parquet").collect()}
    return read


def found(spark, job):
    return {row[0]: tuple(row)[1:] for row in job(spark, data_dir(FOLDER)).collect()}


def test_shards(spark, tables):
    rows = jobs.document_shards(spark, data_dir(FOLDER)).collect()
    texts = {i: (doc.text or "").encode() for i, doc in tables("documents").items()}
    assert {r.doc_id: (r.size, r.text_crc32, r.law, r.grown_shard) for r in rows} == {i: (len(t) + 16, zlib.crc32(t), "rows", None) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_repeated_passages(spark, tables):
    seen, expected = set(), {}
    for i, doc in sorted(tables("documents").items()):
        data = (doc.text or "").encode()
        cut = np.zeros(len(data) + 1, dtype=bool)
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                cut[at : at + 100] = True
            seen.add(string)
        spans = int((cut[1:] & ~cut[:-1]).sum() + cut[0])
        expected[i] = (len(data), int(cut.sum()), spans, sha(np.frombuffer(data, np.uint8)[~cut[:-1]].tobytes()))
    assert found(spark, jobs.repeated_passages) == expected


def test_toxicity(spark, tables):
    rows = found(spark, jobs.toxic_documents)
    assert set(rows) == set(tables("documents"))
    for i, (held_out, score, predicted) in rows.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == int(score >= 0.5)


def test_byte_pairs(spark, tables):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for i, doc in tables("documents").items():
        ids = encoding.encode_ordinary(doc.text or "")
        expected[i] = (len(ids), sha(np.array(ids, dtype="<u4").tobytes()), sha((doc.text or "").encode()))
    assert found(spark, jobs.document_tokens) == expected


def test_benchmark_leaks(spark, tables):
    windows = defaultdict(set)
    for row in spark.read.parquet(f"{data_dir(FOLDER)}/benchmark.parquet").collect():
        words = WORDS.findall(lower(row.text))
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at : at + size])].add(str(row.item_id))
    expected = {}
    for i, doc in tables("documents").items():
        words, hit, items = WORDS.findall(lower(doc.text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    items |= own
        expected[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items)).encode()), bool(hit))
    assert found(spark, jobs.benchmark_leaks) == expected
    assert any(row[-1] for row in expected.values())


def test_url_verdicts(spark, tables):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    pages = tables("pages")
    for row in jobs.url_verdicts(spark, data_dir(FOLDER)).collect():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", pages[row.page_id].url or "")
        host, path = (lower(match[1]), match[2]) if match else ("", "")
        fits = [(len(h) + len(p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_document_families(spark, tables):
    sets = {}
    for i, doc in tables("documents").items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(doc.text))
        sets[i] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
    family = {i: i for i in sets}

    def smallest(i):
        while family[i] != i:
            i = family[i]
        return i
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            one, other = sorted((smallest(a), smallest(b)))
            family[other] = one
    assert found(spark, jobs.document_families) == {i: (len(s), smallest(i), smallest(i) == i) for i, s in sets.items()}


def test_similar_vectors(spark, tables):
    vectors = {i: np.array(row.embedding, dtype=np.float64) for i, row in tables("embeddings").items() if row.embedding and None not in row.embedding}
    near = hits = 0
    answers = defaultdict(list)
    for row in jobs.similar_vectors(spark, data_dir(FOLDER)).orderBy("query_id", "rank").collect():
        assert row.score == pytest.approx(math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12)
        answers[row.query_id].append(row.vec_id)
    assert set(answers) == {i for i in vectors if i % 100 == 0}
    for i, got in answers.items():
        best = sorted((math.dist(vectors[i], v), j) for j, v in vectors.items() if j != i)[:10]
        near, hits = near + len(best), hits + len({j for _, j in best} & set(got))
    assert hits >= 0.9 * near


def test_packed_documents(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1], dtype="<u4") for i, doc in tables("documents").items()}
    rows = jobs.packed_documents(spark, data_dir(FOLDER)).collect()
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id])
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))


def test_vector_codes(spark, tables):
    from .test_vector_codes import plain_codes
    rows = {i: r for i, r in tables("embeddings").items() if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    codes, books = plain_codes([(i, r.embedding) for i, r in rows.items()], 4, 256, 4)
    totals = defaultdict(int)
    for i, (_, error) in codes.items():
        totals[rows[i].label] += error
    digest = sha(",".join(str(x) for book in books for x in book.ravel().tolist()).encode())
    assert found(spark, jobs.vector_codes) == {i: (code, error, totals[rows[i].label], digest) for i, (code, error) in codes.items()}


def test_filter_orders(spark, tables):
    from .test_filter_audit import one_by_one
    labels = {i: (row.quality, row.toxic) for i, row in tables("labels").items()}
    rows = jobs.filter_orders(spark, data_dir(FOLDER)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == one_by_one([(i, d.text, d.lang) for i, d in tables("documents").items()], labels)
