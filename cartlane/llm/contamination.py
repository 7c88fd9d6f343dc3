"""Benchmark texts inside documents, found by Wu-Manber search over words.

All windows of the benchmark are searched at once. A table gives, for the last two
words of a position, how far the search may jump before any window could end; where
it may not jump, those two words select the windows to compare word by word. The
words of a batch are searched in many lanes side by side, so that each step is one
array operation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, LOWER, Words, filter_texts, find_words, mix, slices, text_bytes

#: Benchmark text whose windows are sent to the executors at once.
BENCHMARK_BYTES = 16 << 20
TABLE = 1 << 18
LANE = 256


class Patterns(NamedTuple):
    """Windows of one length: word hashes, sorted by the hash of their last block."""

    words: np.ndarray
    ending: np.ndarray
    shift: np.ndarray
    #: The items that hold window ``i`` are ``items[owner[i] : owner[i + 1]]``.
    owner: np.ndarray
    items: np.ndarray
    #: Where window ``i`` begins among the benchmark's words, and all these words.
    first: np.ndarray
    text: list[bytes]


def word_texts(data: np.ndarray, words: Words, at: range | None = None) -> list[bytes]:
    """Bytes of words, with A-Z lower-cased."""
    at = at if at is not None else range(len(words.start))
    return [LOWER[data[words.start[i] : words.end[i]]].tobytes() for i in at]


def _blocks(words: np.ndarray, size: int, at: np.ndarray) -> np.ndarray:
    """Hash of the one or two words from each position on."""
    return mix(words[at] * np.uint64(3) + words[at + size - 1])


def build_patterns(items: pa.Table, window: int) -> list[Patterns]:
    """Tables for the windows of ``items``, by length; a shorter item is one window."""
    data, offsets = text_bytes(items.column("text"))
    words = find_words(data, offsets, ALPHANUMERIC)
    text = word_texts(data, words)
    by_length: dict[int, dict[bytes, set[int]]] = {}
    first: dict[bytes, int] = {}
    for i in range(items.num_rows):
        own = words.hash[words.first[i] : words.first[i + 1]]
        size = min(window, len(own))
        for start in range(len(own) - size + 1 if size else 0):
            name = own[start : start + size].tobytes()
            by_length.setdefault(size, {}).setdefault(name, set()).add(i)
            first.setdefault(name, int(words.first[i]) + start)
    out = []
    for size, found in by_length.items():
        table = np.frombuffer(b"".join(found), dtype=np.uint64).reshape(-1, size)
        block = min(2, size)
        ending = _blocks(table.ravel(), block, np.arange(len(table)) * size + size - block)
        order = np.argsort(ending, kind="stable")
        shift = np.full(TABLE, size - block + 1, dtype=np.int64)
        for at in range(size - block + 1):
            np.minimum.at(shift, _blocks(table.ravel(), block, np.arange(len(table)) * size + at) % np.uint64(TABLE), size - block - at)
        owners = list(found.values())
        owners = [sorted(owners[i]) for i in order.tolist()]
        out.append(Patterns(table[order], ending[order], shift, np.append(0, np.cumsum([len(o) for o in owners])), np.concatenate(owners), np.array([first[name] for name in found])[order], text))
    return out


def search(words: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all occurrences, and the window that occurs at each."""
    size = patterns.words.shape[1]
    block, last = min(2, size), len(words) - size + 1
    at = np.arange(0, max(last, 0), LANE)
    stop = np.minimum(at + LANE, last)
    found = []
    while len(at):
        jump = patterns.shift[_blocks(words, block, at + size - block) % np.uint64(TABLE)]
        found.append(at[jump == 0])
        at = at + np.maximum(jump, 1)
        on = at < stop
        at, stop = at[on], stop[on]
    start = np.concatenate(found) if found else np.zeros(0, np.int64)
    ending = _blocks(words, block, start + size - block)
    low, high = (np.searchsorted(patterns.ending, ending, side=s) for s in ("left", "right"))
    at = np.repeat(np.arange(len(start)), high - low)
    window = np.arange(len(at)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[at]
    for i in range(size):
        same = words[start[at] + i] == patterns.words[window, i]
        at, window = at[same], window[same]
    return start[at], window


def _occurrences(data: np.ndarray, words: Words, patterns: Patterns) -> tuple[np.ndarray, ...]:
    """Text, first word, end and window of each occurrence that lies within one text.

    Word hashes find them, and the words themselves confirm them.
    """
    start, window = search(words.hash, patterns)
    size = patterns.words.shape[1]
    end = start + size
    text = np.searchsorted(words.first, start, side="right") - 1
    inside = end <= words.first[text + 1]
    first = patterns.first[window]
    for i in np.flatnonzero(inside).tolist():
        inside[i] = word_texts(data, words, range(start[i], end[i])) == patterns.text[first[i] : first[i] + size]
    return text[inside], start[inside], end[inside], window[inside]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _searched(patterns: list[Patterns], names: list[str], last: bool) -> Callable:
    """Add the word spans and the items found in each text; the last pass sums them up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                words = find_words(data, offsets, ALPHANUMERIC)
                spans, items = part.column("spans").to_pylist(), part.column("items").to_pylist()
                for table in patterns:
                    for i, a, b, w in zip(*(x.tolist() for x in _occurrences(data, words, table)), strict=True):
                        first = int(words.first[i])
                        spans[i].append({"start": a - first, "end": b - first})
                        items[i] += [names[o] for o in table.items[table.owner[w] : table.owner[w + 1]]]
                spans = [_merged(s) for s in spans]
                items = [sorted(set(x)) for x in items]
                found = [pa.array(spans, _SPANS), pa.array(items, pa.list_(pa.string()))]
                if last:
                    hit = [sum(s["end"] - s["start"] for s in own) for own in spans]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(hit, pa.int64()), *found], ["doc_id", "n_words", "n_hit", "spans", "items"])
                else:
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), *found], ["doc_id", "text", "spans", "items"])

    return run


def _merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def _parts(benchmark: DataFrame, limit: int) -> Iterator[pa.Table]:
    """The items that have an id, in parts of about ``limit`` bytes; at least one part."""
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text") + F.octet_length("item_id")), F.lit(0))).first()[0]
    count = total // limit + 1
    for i in range(count):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i).toArrow()


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, benchmark_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """The rows, with all their columns, in which ``find_contamination`` finds nothing."""

    def clean(patterns: list[Patterns]) -> Callable:
        def wanted(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            words = find_words(data, offsets, ALPHANUMERIC)
            out = np.ones(len(offsets) - 1, dtype=bool)
            for table in patterns:
                out[_occurrences(data, words, table)[0]] = False
            return out

        return wanted

    for part in _parts(benchmark, benchmark_bytes):
        documents = documents.mapInArrow(filter_texts(clean(build_patterns(part, window))), documents.schema)
    return documents


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, benchmark_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """Find every place where ``window`` consecutive words of a benchmark item occur.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    An item of fewer words is searched as a whole; one without words, or without
    ``item_id``, takes no part. A benchmark of more than ``benchmark_bytes`` is searched
    part by part in one pass over the documents.

    Returns a row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence), ``spans`` (their runs, as word positions from 0) and ``items`` (ids
    found, sorted as strings). A null or empty text has no words. Repeated rows are
    each returned, and other columns are ignored.
    """
    parts = list(_parts(benchmark, benchmark_bytes))
    found = documents.select("doc_id", "text", F.array().cast("array<struct<start:long,end:long>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for i, part in enumerate(parts, 1):
        last = i == len(parts)
        kind = documents.schema["doc_id"].dataType.simpleString()
        columns = "n_words long, n_hit long" if last else "text string"
        found = found.mapInArrow(_searched(build_patterns(part, window), part.column("item_id").to_pylist(), last), f"doc_id {kind}, {columns}, spans array<struct<start:long,end:long>>, items array<string>")
    return found

