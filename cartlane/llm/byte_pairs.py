"""Byte-pair token ids of whole texts, and the texts of token ids.

Texts are cut into pieces without a regular expression. Each character has a class,
and each class is a function from the state before it to the state after it. There
are few such functions, all their compositions included, so a prefix scan over
composition numbers gives the state at every character with array lookups alone.
Each distinct piece is then merged once and remembered.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import slices, span_hashes, text_bytes

#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Letters and numbers that Unicode 16 added, as first and last code points; Python may know an older version.
LETTERS_16 = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4),
    (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3),
    (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NUMBERS_16 = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
#: English endings that form a piece with the apostrophe before them.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

LETTER, NUMBER, OTHER, SPACE = range(4)
#: Classes that depend on what follows: a blank or another space before a visible
#: character, and an apostrophe before an ending of one or two letters.
LAST_BLANK, LAST_SPACE, SHORT_ENDING, LONG_ENDING = range(4, 8)

#: States: within letters, numbers, other signs or spaces; after a blank that belongs
#: to what follows; two or one letters before an ending is complete; after a whole piece.
IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, BLANK, TWO_LEFT, ONE_LEFT, WHOLE = range(8)

#: Pieces remembered by a worker.
CACHED_PIECES = 1 << 20
#: Bytes of the longest piece that is remembered.
LONGEST_CACHED = 100
#: Bytes up to which a piece is merged without a heap.
SHORT_PIECE = 100
_LANE = 256


def _step(state: int, kind: int) -> tuple[int, bool]:
    """State after a character, and whether the character opens a piece."""
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return WHOLE, False
    if kind == LAST_BLANK:
        return BLANK, True
    if kind == LAST_SPACE:
        return WHOLE, True
    if kind in (SHORT_ENDING, LONG_ENDING):
        if state in (IN_OTHER, BLANK):
            return IN_OTHER, False
        return (ONE_LEFT if kind == SHORT_ENDING else TWO_LEFT), True
    return kind, state not in (kind, BLANK)


def _compositions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that runs of characters amount to: their values, the number of each
    character class (from 8 on, for the first character of a text), and the product table."""
    functions = [tuple(_step(s, k)[0] for s in range(8)) for k in range(8)]
    functions += [(_step(WHOLE, k)[0],) * 8 for k in range(8)]
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    classes = [number[f] for f in functions]
    for f in functions:  # grows until it is closed under composition
        for g in functions[:16]:
            both = tuple(g[s] for s in f)
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
    product = np.array([[number.get(tuple(g[s] for s in f), 0) for g in functions] for f in functions], dtype=np.uint16)
    return np.array(functions, dtype=np.uint8), np.array(classes, dtype=np.uint16), product


_VALUES, _OF_CLASS, _PRODUCT = _compositions()
_OPENS = np.array([[_step(s, k)[1] for k in range(8)] for s in range(8)])


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point, without regard to its neighbours."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], dtype=np.uint8)
    for kind, ranges in ((LETTER, LETTERS_16), (NUMBER, NUMBERS_16)):
        for first, last in ranges:
            out[first : last + 1] = kind
    out[WHITE_SPACE] = SPACE
    return out


def _states(functions: np.ndarray) -> np.ndarray:
    """State after each character: scan lanes side by side, then join them."""
    lanes = -(-len(functions) // _LANE)
    grid = np.zeros(lanes * _LANE, dtype=np.uint16)
    grid[: len(functions)] = functions
    grid = np.ascontiguousarray(grid.reshape(lanes, _LANE).T)
    for i in range(1, _LANE):
        grid[i] = _PRODUCT[grid[i - 1], grid[i]]
    before = np.full(lanes, WHOLE, dtype=np.uint8)
    state = WHOLE
    for lane, total in enumerate(grid[-1].tolist()):
        before[lane] = state
        state = int(_VALUES[total, state])
    return _VALUES[grid, before].T.ravel()[: len(functions)]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of the texts begin."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _classes()[points]
    first = np.zeros(len(at) + 1, dtype=bool)
    first[np.searchsorted(at, offsets)] = True
    next_visible = np.append(kind[1:] != SPACE, False) & ~first[1:]
    last = (kind == SPACE) & next_visible
    kind[last] = np.where(points[last] == 32, LAST_BLANK, LAST_SPACE)
    quotes = np.flatnonzero(points == ord("'"))
    for ending in ENDINGS:
        here = quotes[quotes + len(ending) < len(points)]
        for i, char in enumerate(ending, 1):
            here = here[(points[here + i] == ord(char)) & ~first[here + i]]
        kind[here] = SHORT_ENDING if len(ending) == 1 else LONG_ENDING
    states = _states(_OF_CLASS[kind + 8 * first[:-1]])
    before = np.append(np.uint8(WHOLE), states[:-1])
    return at[_OPENS[before, kind] | first[:-1]]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 token and rank per line.

    Without a path: ``byte_bpe_multi_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair of lowest rank is merged first, from the left."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) <= SHORT_PIECE:
        return _merge_short(piece, ranks)
    end = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))
    todo = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(len(piece) - 1) if piece[i : i + 2] in ranks]
    heapify(todo)
    while todo:
        _, i, stop = heappop(todo)
        middle = end[i]
        if not middle or middle >= stop or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < len(piece):
            before[stop] = i
            if (rank := ranks.get(piece[i : end[stop]])) is not None:
                heappush(todo, (rank, i, end[stop]))
        if before[i] >= 0 and (rank := ranks.get(piece[before[i] : stop])) is not None:
            heappush(todo, (rank, before[i], stop))
    out, i = [], 0
    while i < len(piece):
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for few bytes, where looking at every pair is quicker than a heap."""
    none, get = len(ranks) << 1, ranks.get
    start = list(range(len(piece) + 1))
    pairs = [get(piece[i : i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        del start[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = get(piece[start[i] : start[i + 2]], none)
        if i:
            pairs[i - 1] = get(piece[start[i - 1] : start[i + 1]], none)
    return [ranks[piece[a:b]] for a, b in zip(start, start[1:], strict=False)]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def encode_batch(data: np.ndarray, offsets: np.ndarray, ranks: dict[bytes, int], known: dict[bytes, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, and the offsets of each text's ids."""
    start = piece_starts(data, offsets)
    end = np.append(start[1:], len(data))
    _, where, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
    text = data.tobytes()
    merged = []
    for a, b in zip(start[where].tolist(), end[where].tolist(), strict=True):
        piece = text[a:b]
        if (ids := known.get(piece)) is None:
            ids = merge_piece(piece, ranks)
            if len(known) >= CACHED_PIECES:
                known.clear()
            if len(piece) <= LONGEST_CACHED:
                known[piece] = ids
        merged.append(ids)
    sizes = np.array([len(m) for m in merged], dtype=np.int64)
    flat = np.array([i for m in merged for i in m], dtype=np.uint32)
    count = sizes[which]
    ids = flat[_spread((np.cumsum(sizes) - sizes)[which], count)] if len(flat) else flat
    return ids, np.append(0, np.cumsum(count))[np.searchsorted(start, offsets)]


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def _encoded(ranks: dict[bytes, int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = encode_batch(*text_bytes(part.column("text")), ranks, known)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), _binary(ids.astype("<u4").view(np.uint8), offsets * 4)], ["doc_id", "n_tokens", "token_ids"])

    return run


def _decoded(ranks: dict[bytes, int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        vocabulary = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        sizes = np.array([len(t) for t in tokens])
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            for part in slices(batch, "token_ids"):
                data, offsets = text_bytes(part.column("token_ids"))
                ids = np.frombuffer(data.tobytes(), dtype="<u4")
                size = sizes[ids]
                text = vocabulary[_spread(starts[ids], size)] if len(ids) else data
                ends = np.append(0, np.cumsum(size))[offsets // 4]
                yield pa.RecordBatch.from_arrays([*part.columns, _binary(text, ends)], [*part.schema.names, "decoded"])

    return run


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` (unsigned 32-bit, little-endian) of each row.

    Marks of special tokens are ordinary text. A null or empty text has no tokens.
    Repeated rows are each encoded; other columns are ignored. ``ranks`` must hold
    every single byte.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_encoded(ranks), f"doc_id {kind}, n_tokens long, token_ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decoded(ranks), f"{columns}, decoded binary")
