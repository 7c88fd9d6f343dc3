"""Packed sequences hold every token of every document once, with little padding."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartlane.llm.packing import TextTokens, deal, fill, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_differencing_gives_near_equal_sums():
    sizes = np.random.default_rng(1).integers(1, 500, 400)
    sums = np.bincount(deal(sizes, 20), sizes, 20)
    assert sums.sum() == sizes.sum()
    assert sums.max() - sums.min() <= 2
    # Two windows are the classic case: 8, 7, 6, 5 and 4 end two apart.
    assert sorted(np.bincount(deal(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]


@pytest.mark.parametrize("sizes", [[], [5], [100] * 7, [60] * 50, [99, 1] * 30, [51] * 9, [1] * 3])
def test_windows_hold_all_and_never_too_much(sizes):
    sizes = np.array(sizes, dtype=np.int64)
    parts = fill(sizes, 100)
    assert np.array_equal(np.bincount(parts[:, 0], parts[:, 2], len(sizes)), sizes)
    assert (np.bincount(parts[:, 3], parts[:, 2]) <= 100).all()
    assert (parts[:, 2] > 0).all()


def test_every_token_lies_in_one_piece(spark):
    texts = ["", None, "one", "Some Words, and\nmore. " * 9, "a much longer text " * 900, "é ß 漢字 🙂", "copy of this", "copy of this"]
    rows = [(i, text, i) for i, text in enumerate(texts * 12)] + [(None, "without an id", 0), (3, "repeated id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    found = pack_documents(docs.repartition(4), PATH, capacity=64).toPandas()

    tokenizer = Tokenizer.from_file(PATH)
    expected = sorted(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes() for _, text, _ in rows)
    assert (found["token_ids"].str.len() == found["length"] * 4).all()
    named = found[found["doc_id"].notna() & (found["doc_id"] != 3)].sort_values(["doc_id", "start"]).groupby("doc_id")
    whole = named["token_ids"].agg(b"".join)
    assert (whole.str.len() == named["doc_tokens"].first() * 4).all()
    assert not set(whole) - set(expected)
    assert found["length"].sum() * 4 == sum(map(len, expected))
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 64
    assert found["sequence_id"].nunique() * 64 < found["length"].sum() * 1.02


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_of_words_are_those_of_the_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokens, tokenizer = TextTokens(path), Tokenizer.from_file(path)
    texts = ["skipped", " it 's DON't\x1cstop\xa0now\u2003\u0301e\u0301 ", "ΑΣ Σ\tσ\r\n\n1234\x0b5a6", "", None, "x" * 300 + " 漢字かな 🙂🙂 <|endoftext|> --a..b", " ", "a\u0301 \u0301a İI"]
    for _ in range(2):
        ids, at = tokens.of(pa.array(texts).slice(1))
        for text, first, last in zip(texts[1:], at[:-1], at[1:], strict=True):
            assert ids[first:last].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_without_documents(spark):
    found = pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH)
    assert found.count() == 0
