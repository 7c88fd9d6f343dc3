"""Packs documents into token sequences of one length with little padding.

A document's tokens are cut into full sequences and a rest. Rests are dealt to
sequences by multiway differencing (Karmarkar and Karp): partial partitions are merged,
the fullest sequence of one with the emptiest of the other, until one remains.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .storage import saved
from .words import slices

#: Rests that are dealt out together. More pad less, in time that grows with the square.
GROUP = 1024
#: Share of the tokens that may be cut off documents to fill sequences.
CUT = 0.02
#: Documents of one task when sequences are filled; each task may leave one of them short.
TASK_DOCUMENTS = 50_000

#: Length of all words together whose tokens a task remembers.
KNOWN_CHARACTERS = 10_000_000

PIECES = "doc_id long, start long, length long, doc_tokens long, token_ids binary"
PACKED = f"{PIECES}, sequence_id long, offset long"


def deal(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each size, so that the windows' sums are near equal.

    Each size starts as a partition of its own, with all other windows empty. The two
    partitions with the largest differences are merged in opposite order, so that these
    differences cancel.
    """
    if windows == 1 or len(sizes) < 2:
        return np.zeros(len(sizes), dtype=np.int64)
    sums: list[np.ndarray | None] = [None] * len(sizes)
    merges: list[tuple[int, int, np.ndarray]] = []
    todo = [(-int(size), i) for i, size in enumerate(sizes)]
    heapify(todo)

    def take() -> tuple[int, np.ndarray]:
        _, i = heappop(todo)
        held, sums[i] = sums[i], None
        if held is None:
            held = np.zeros(windows, dtype=np.int64)
            held[-1] = sizes[i]
        return i, held

    while len(todo) > 1:
        (a, ascending), (b, other) = take(), take()
        total = ascending + other[::-1]
        order = np.argsort(total, kind="stable")
        total = total[order]
        merges.append((a, b, order))
        sums.append(total - total[0])
        heappush(todo, (-int(total[-1] - total[0]), len(sums) - 1))

    named: dict[int, np.ndarray] = {len(sums) - 1: np.arange(windows)}
    for i in range(len(merges) - 1, -1, -1):
        a, b, order = merges[i]
        window = np.empty(windows, dtype=np.int64)
        window[order] = named.pop(len(sizes) + i)
        named[a], named[b] = window, window[::-1]
    return np.array([named[i][-1] for i in range(len(sizes))])


def fill(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Parts ``(piece, start, length, window)`` of all pieces, with no window over ``capacity``.

    There are as few windows as can hold all, and more while over ``CUT`` of all tokens
    exceed the capacity. What still exceeds it is cut off and fills the room of others.
    """
    total = int(sizes.sum())
    windows = max(-(-total // capacity), 1)
    while True:
        window = deal(sizes, windows)
        excess = int(np.maximum(np.bincount(window, sizes, windows) - capacity, 0).sum())
        if excess <= CUT * total:
            break
        windows += -(-excess // capacity)

    room = capacity - np.bincount(window, sizes, windows).astype(np.int64)
    kept, loose = sizes.astype(np.int64), []
    for piece in np.argsort(sizes, kind="stable")[::-1]:
        if (over := min(-room[window[piece]], kept[piece])) > 0:
            kept[piece] -= over
            room[window[piece]] += over
            loose.append((piece, kept[piece], over))
    parts = [(piece, 0, kept[piece], window[piece]) for piece in np.flatnonzero(kept)]
    free = iter(np.flatnonzero(room > 0))
    target = None
    for piece, start, length in loose:
        while length:
            if target is None or not room[target]:
                target = next(free)
            fits = min(length, room[target])
            parts.append((piece, start, fits, target))
            room[target] -= fits
            start, length = start + fits, length - fits
    return np.array(parts, dtype=np.int64).reshape(-1, 4)


class TextTokens:
    """Token ids of many texts at once.

    If the tokenizer ignores white space and the case of letters, and never joins letters and
    punctuation, words are encoded on their own, and each distinct word only once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.characters = 0
        whole, *words = self.encode(["A b,c", "a", "b", ",", "c"])
        self.apart = whole == b"".join(words)

    def encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def look_up(self, words: list[str]) -> list[bytes]:
        new = [word for word in words if word not in self.known]
        self.characters += sum(map(len, new))
        if self.characters > KNOWN_CHARACTERS:
            self.known, new = {}, words
            self.characters = sum(map(len, new))
        self.known.update(zip(new, self.encode(new), strict=True))
        return list(map(self.known.__getitem__, words))

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where those of each text begin and end."""
        texts = texts.fill_null("")
        if self.apart:
            split = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), "([a-z])([.,;:!?])", r"\1 \2"))
            words = split.flatten().dictionary_encode()
            ids, first, used = self.look_up(words.dictionary.to_pylist()), split.offsets.to_numpy(), words.indices
            first = first - first[0]
        else:
            ids, first, used = self.encode(texts.to_pylist()), np.arange(len(texts) + 1), pa.array(np.arange(len(texts)))
        ends = np.cumsum([0, *map(len, ids)]) // 4
        lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.frombuffer(b"".join(ids), dtype=np.uint32))).take(used)
        at = lists.offsets.to_numpy()
        return lists.values.to_numpy(), at[first]


@lru_cache(maxsize=1)
def _tokens(path: str) -> TextTokens:
    return TextTokens(path)


def _cut(path: str, end_id: int, capacity: int) -> Callable:
    """For ``mapInArrow``: token ids of each text, cut into full sequences and a rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = _tokens(path), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                ids, at = tokens.of(part.column("text"))
                for doc_id, first, last in zip(part.column("doc_id").to_pylist(), at[:-1], at[1:], strict=True):
                    own = ids[first:last].astype("<u4").tobytes() + end
                    size = len(own) // 4
                    rows += [(doc_id, start, min(capacity, size - start), size, own[4 * start : 4 * (start + capacity)]) for start in range(0, size, capacity)]
                yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "start", "length", "doc_tokens", "token_ids"), row, strict=True)) for row in rows], _PIECES)

    return run


_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("token_ids", pa.binary())])


def _pack(capacity: int) -> Callable:
    """For ``mapInArrow``: give each piece its sequence and its place there."""

    def placed(pieces: pa.Table, first: int) -> tuple[pa.RecordBatch, int]:
        length = pieces["length"].to_numpy()
        full, rest = np.flatnonzero(length == capacity), np.flatnonzero(length < capacity)
        whole = np.stack([full, np.zeros_like(full), length[full], np.arange(len(full))], axis=1)
        parts = fill(length[rest], capacity)
        parts[:, 0] = rest[parts[:, 0]]
        parts[:, 3] += len(full)
        parts = np.concatenate([whole, parts])
        piece, skipped, size, sequence = parts[np.argsort(parts[:, 3], kind="stable")].T
        before = np.cumsum(size) - size
        opens = np.append(True, np.diff(sequence) > 0)
        ids = pieces["token_ids"].to_pylist()
        out = {
            "doc_id": pieces["doc_id"].take(piece),
            "start": pieces["start"].to_numpy()[piece] + skipped,
            "length": size,
            "doc_tokens": pieces["doc_tokens"].take(piece),
            "token_ids": pa.array([ids[p][4 * a : 4 * (a + n)] for p, a, n in zip(piece, skipped, size, strict=True)], pa.binary()),
            "sequence_id": first + sequence,
            "offset": before - before[opens][np.cumsum(opens) - 1],
        }
        return pa.table(out).combine_chunks().to_batches()[0], first + int(sequence[-1]) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP):
                held.append(batch.slice(start, GROUP))
                if sum(b.num_rows for b in held) >= GROUP:
                    out, next_id = placed(pa.Table.from_batches(held), next_id)
                    held = []
                    yield out
        if held:
            yield placed(pa.Table.from_batches(held), next_id)[0]

    return run


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; ``tokenizer`` is the path of a tokenizer
    file, the same on every machine. A document's tokens are those of its whole text, then
    ``end_id``. A document longer than a sequence is cut into full ones and a rest. Other
    documents stay whole, but for ends that fill up sequences (``CUT`` of all tokens at most).

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens`` (of the whole document), ``token_ids`` (little-endian unsigned 32-bit
    integers), ``sequence_id`` and ``offset`` (tokens of the sequence before the piece).
    Sequence ids are unique but have gaps.

    A null or empty text is only ``end_id``. Repeated rows and rows whose doc_id is null
    are packed like any other. Other columns are ignored; without documents there are no
    rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = saved(texts.mapInArrow(_cut(tokenizer, end_id, capacity), PIECES))
    tasks = pieces.count() // TASK_DOCUMENTS + 1
    return pieces.coalesce(tasks).mapInArrow(_pack(capacity), PACKED)
