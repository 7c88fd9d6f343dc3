import os
import random

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlane.llm.byte_pairs import decode, encode, merge_piece, piece_starts, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
EXPECTED = tiktoken.Encoding("expected", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})


def pieces_of(texts):
    parts = [t.encode() for t in texts]
    offsets = np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int64)
    return np.frombuffer(b"".join(parts), dtype=np.uint8), offsets


def ids_of(texts):
    from cartlane.llm.byte_pairs import encode_batch
    ids, offsets = encode_batch(*pieces_of(texts), RANKS, {})
    return [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("'' \t\nsrevmltdSax19é!-字  \x1c")), max_size=25) | st.text(max_size=20), max_size=5))
def test_equals_the_library(texts):
    assert ids_of(texts) == [EXPECTED.encode_ordinary(t) for t in texts]


def test_every_character():
    chars = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text = "".join(f"a{c}1{c}" for c in chars)
    assert ids_of([text]) == [EXPECTED.encode_ordinary(text)]


def test_long_piece():
    rng = random.Random(1)
    piece = "".join(rng.choice("abcé") for _ in range(30000))
    assert merge_piece(piece.encode(), RANKS) == EXPECTED.encode_ordinary(piece)
    assert len(piece_starts(*pieces_of([piece, piece]))) == 2


def test_round_trip(spark):
    rows = [(1, "It's we'll 'tis  fine\n\n ok", "x"), (2, None, None), (3, "", "x"), (None, " x" * 100000, "x"), (1, "<|endoftext|>", "x")]
    found = decode(encode(spark.createDataFrame(rows, "doc_id long, text string, decoded string"), RANKS), RANKS).collect()
    assert [(r.doc_id, bytes(r.decoded).decode()) for r in found] == [(r[0], r[1] or "") for r in rows]
    assert [np.frombuffer(bytes(r.token_ids), "<u4").tolist() for r in found] == [EXPECTED.encode_ordinary(r[1] or "") for r in rows]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(none, RANKS), RANKS).collect() == []
