"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts is one byte array and the offsets at which its texts begin.
Words are found and hashed with array operations over the whole batch, so the
cost of a word does not include a Python call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text forms a batch of its own.
BATCH_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PRIME, _ROOT = (1 << 31) - 1, 1_234_567_891

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` in text whose A-Z are lower-cased.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[128:] = True

#: Bytes of ``[^\x20\x09-\x0D]+``.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


class Words(NamedTuple):
    """Words of a batch; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    values = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text, or one row."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))

    def of(base: np.uint64) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(_BASE), of(inverse)


@lru_cache(maxsize=1)
def _residues(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a number and of its inverse, modulo a prime."""

    def of(base: int) -> np.ndarray:
        steps = np.ones(size, dtype=np.uint64)
        known = 1
        while known < size:
            steps[known : 2 * known] = steps[:known][: size - known] * np.uint64(pow(base, known, _PRIME)) % np.uint64(_PRIME)
            known *= 2
        return steps

    return of(_ROOT), of(pow(_ROOT, -1, _PRIME))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal content gives equal hashes.

    Two sums are mixed: one modulo 2^64, in which some long regular ranges would meet, and
    one modulo a prime, in which they do not.
    """
    size = 1 << max(16, int(len(data)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=total[1:])
    first = (total[end] - total[start]) * inverse[start]

    power, inverse = _residues(size)
    prime = np.uint64(_PRIME)
    for at in range(0, len(data), 1 << 24):  # so many products of 39 bits add up to 63 bits
        part = slice(at, at + (1 << 24))
        np.cumsum(data[part] * power[part][: len(data[part])], out=total[1:][part])
        total[1:][part] += total[at] % prime
    second = (total[end] + prime * (total[start] // prime + np.uint64(1)) - total[start]) % prime * inverse[start] % prime
    return mix(first + mix(second) + (end - start).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> Words:
    """Longest runs of ``member`` bytes within each text, with A-Z lower-cased first."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = member[data]
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    opens[heads] = inside[heads]
    closes = inside[:-1] & ~inside[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    closes[tails] = inside[tails]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(start, end, span_hashes(data, start, end), np.searchsorted(start, offsets))


def filter_texts(wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable:
    """For ``mapInArrow``: keep whole rows whose ``text`` is wanted, judged by its batch's bytes and offsets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(wanted(*text_bytes(part.column("text")))))

    return run
