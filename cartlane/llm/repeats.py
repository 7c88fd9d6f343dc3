"""Removal of long byte strings that an earlier place of the corpus already holds.

1. Each text is cut into runs of string starts that share an anchor: the smallest
   32-byte gram of the string. The cut depends on content alone, so equal strings
   fall into runs with equal anchors.
2. Runs are sorted by anchor and content. A run equal to an earlier one is a repeat.
3. Runs that share an anchor but differ, such as the edges of a quoted passage,
   are read again. Their suffix array brings equal strings together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved
from .suffix_order import suffix_order
from .words import mix, slices, span_hashes, text_bytes

#: Bytes of an anchor; a power of two.
GRAM = 32
#: Text sorted in one suffix array, unless a single anchor has more.
SORT_BYTES = 1 << 18
#: Text within which repeated runs are settled before they are sorted.
SETTLE_BYTES = 1 << 23
#: Differing runs of one anchor that are sorted in one task.
COMMON_ANCHOR = 50_000

_PLACE = ["doc_id", "copy", "start", "count"]
_PLACE_TYPE = "doc_id long, copy int, start int, count int"
_BYTES = mix(np.arange(256, dtype=np.uint64) + np.uint64(77))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on, by doubling."""
    out, size, factor = _BYTES[data], 1, 0xD1342543DE82EF95
    while size < GRAM:
        out = out[:-size] * np.uint64(factor) + out[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    return mix(out)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def text_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first start and number of starts of each run, and its text."""
    if len(data) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    bits = np.uint64(len(data).bit_length())
    grams = _gram_hashes(data)
    best = _window_minima(((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
    inside = np.zeros(len(best) + 1, dtype=np.int32)
    for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - begin >= length:
            inside[begin] += 1
            inside[end - length + 1] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    opens = inside.copy()
    opens[1:] &= (best[1:] != best[:-1]) | ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(best)]
    opens[heads] = inside[heads]
    start = np.flatnonzero(opens)
    text = np.searchsorted(offsets, start, side="right") - 1
    end = np.minimum(np.append(start[1:], len(data)), offsets[text + 1] - length + 1)
    anchor = grams[(best[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)]
    return anchor.view(np.int64), span_hashes(data, start, end + length - 1).view(np.int64), start, end - start, text


def _runs(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", SETTLE_BYTES)):
            parts = []
            for part in slices(batch, "text", 1 << 19):
                data, offsets = text_bytes(part.column("text"))
                anchor, content, start, count, text = text_runs(data, offsets, length)
                doc_id, copy = (part.column(c).take(pa.array(text)) for c in ("doc_id", "copy"))
                parts.append(pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(content, pa.int64()), doc_id, copy, pa.array(start - offsets[text] if len(text) else start, pa.int32()), pa.array(count, pa.int32())], ["anchor", "content", *_PLACE]))
            yield from _settled(pa.Table.from_batches(parts).combine_chunks()).to_batches()

    return run


def _places(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """Document and start of each row, in a form that sorts a null doc_id first."""
    return [rows.column(c).cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy() for c in _PLACE[:3]]


def _settled(runs: pa.Table) -> pa.Table:
    """Settle runs that repeat another one of the same table before they are sorted.

    A settled run has a negative count, and an anchor of its own that spreads copies
    of one text over all tasks. Only the first of equal runs is still to be compared.
    """
    anchor, content = runs.column("anchor").to_numpy(), runs.column("content").to_numpy()
    place = _places(runs)
    order = np.lexsort((*place[::-1], content, anchor))
    equal = np.zeros(len(order), dtype=bool)
    equal[1:] = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
    same = np.ones(len(order), dtype=bool)
    for values in place:
        same[1:] &= values[order][1:] == values[order][:-1]
    again = np.zeros(len(order), dtype=bool)
    again[order[equal & same]] = True
    settled = np.zeros(len(order), dtype=bool)
    settled[order[equal & ~same]] = True
    own = mix(anchor.view(np.uint64) + mix(sum(p.astype(np.uint64) * np.uint64(k) for p, k in zip(place, (1, 3, 5), strict=True)))).view(np.int64)
    count = runs.column("count").to_numpy()
    runs = runs.set_column(0, "anchor", pa.array(np.where(settled, own, anchor)))
    runs = runs.set_column(5, "count", pa.array(np.where(settled, -count, count), pa.int32()))
    return runs.filter(pa.array(~again))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell repeats of an earlier run from first runs whose anchor has other content too.

    Rows arrive sorted by anchor, content and place. The last first run is held
    back until the next one shows whether they share an anchor. A row that names
    the same place as the one before it comes from a repeated input row.
    """
    names = ["anchor", *_PLACE, "repeat"]
    held, held_shares = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        anchor, content = batch.column("anchor").to_numpy(), batch.column("content").to_numpy()
        first = np.ones(len(anchor), dtype=bool)
        first[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
        at = np.flatnonzero(first)
        next_shares = anchor[at][1:] == anchor[at][:-1]
        shares = np.append(next_shares, False) | np.append(held_shares, next_shares)
        out = ~first
        place = np.stack(_places(batch))
        out[1:] &= first[1:] | (place[:, 1:] != place[:, :-1]).any(axis=0)
        out[at[:-1]] = shares[:-1]
        count = batch.column("count").to_numpy()
        settled = count < 0
        batch = batch.set_column(batch.schema.get_field_index("count"), "count", pa.array(np.abs(count), pa.int32()))
        out, first = out | settled, first & ~settled
        held, held_shares = (None, False) if settled[at[-1]] else (batch.slice(at[-1], 1), bool(shares[-1]))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:-1]), pa.array(~first)], names).filter(pa.array(out))
    if held is not None and held_shares:
        yield pa.RecordBatch.from_arrays([*(held.column(c) for c in names[:-1]), pa.array([False])], names)


def _compared(runs: DataFrame) -> DataFrame:
    order = ["anchor", "content", "doc_id", "copy", "start"]
    return runs.repartition("anchor").sortWithinPartitions(*order).mapInArrow(_compare, f"anchor long, {_PLACE_TYPE}, repeat boolean")


def _cut_texts(length: int) -> Callable:
    """The text of each wanted run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                data, offsets = text_bytes(part.column("text"))
                data, wanted = data.tobytes(), part.column("wanted")
                rows, at = wanted.flatten(), np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy())
                start, count = rows.field("start").to_numpy() + offsets[at], rows.field("count").to_numpy()
                strings = pa.array([data[a : a + n + length - 1] for a, n in zip(start.tolist(), count.tolist(), strict=True)], pa.binary())
                doc_id, copy = (part.column(c).take(pa.array(at)) for c in ("doc_id", "copy"))
                yield pa.RecordBatch.from_arrays([rows.field("anchor"), doc_id, copy, rows.field("start"), rows.field("count"), rows.field("frequent"), strings], ["anchor", *_PLACE, "frequent", "string"])

    return run


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """Starts in each string whose next ``length`` bytes also start earlier in the list.

    Starts that occur once are dropped first, and equal remainders are sorted once.
    """
    data = np.frombuffer(b"".join(strings), dtype=np.uint8)
    sizes = np.array([len(s) for s in strings])
    offsets = np.append(0, np.cumsum(sizes))
    start = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
    _, which, times = np.unique(span_hashes(data, start, start + length), return_inverse=True, return_counts=True)
    start = start[times[which] > 1]
    if not len(start):
        return [np.zeros(0, dtype=np.int64) for _ in strings]
    owner = np.searchsorted(offsets, start, side="right") - 1
    cut = np.flatnonzero(np.append(True, (np.diff(start) > 1) | (np.diff(owner) > 0)))
    joined = data.tobytes()
    pieces: dict[bytes, list[int]] = {}
    for a, b in zip(start[cut].tolist(), start[np.append(cut[1:], len(start)) - 1].tolist(), strict=True):
        pieces.setdefault(joined[a : b + length], []).append(a)

    text, at = b"".join(pieces), np.append(0, np.cumsum([len(p) for p in pieces]))
    order = np.array(suffix_order(list(pieces)))
    piece = np.searchsorted(at, order, side="right") - 1
    fits = order + length <= at[piece + 1]
    order, piece = order[fits], piece[fits]
    new = [True, *(text[a : a + length] != text[b : b + length] for a, b in zip(order[:-1].tolist(), order[1:].tolist(), strict=True))]
    group = np.cumsum(new) - 1
    places = list(pieces.values())
    first = np.full(group[-1] + 1, len(data))
    np.minimum.at(first, group, np.array([places[p][0] for p in piece.tolist()]) + order - at[piece])
    later = []
    for g, p, inner in zip(group.tolist(), piece.tolist(), (order - at[piece]).tolist(), strict=True):
        later += [x + inner for x in places[p] if x + inner > first[g]]
    later = np.sort(np.array(later, dtype=np.int64))
    return [later[a:b] - offset for a, b, offset in zip(*(np.searchsorted(later, offsets)[s] for s in (slice(-1), slice(1, None))), offsets[:-1], strict=True)]


def _sorted_out(length: int) -> Callable:
    """Repeats among the differing runs of each anchor; rows arrive sorted by anchor and place."""

    def repeats(rows: pa.Table) -> pa.RecordBatch:
        places = rows.select(_PLACE[:3]).to_pandas().drop_duplicates()
        order = places.sort_values(_PLACE[:3], na_position="first").index.to_numpy()
        rows = rows.take(order)
        found = repeated_starts(rows.column("string").to_pylist(), length)
        at = np.repeat(np.arange(len(found)), [len(f) for f in found])
        inner = np.concatenate(found).astype(np.int64)
        new = np.flatnonzero(np.append(True, (np.diff(inner) != 1) | (np.diff(at) > 0))) if len(inner) else inner
        count = np.diff(np.append(new, len(inner)))
        place = rows.take(at[new])
        start = place.column("start").to_numpy() + inner[new]
        return pa.RecordBatch.from_arrays([place.column("doc_id").combine_chunks(), place.column("copy").combine_chunks(), pa.array(start, pa.int32()), pa.array(count, pa.int32())], _PLACE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            for part in slices(batch, "string", SORT_BYTES):
                rest.append(part)
                if sum(p.column("string").nbytes for p in rest) < SORT_BYTES:
                    continue
                table = pa.Table.from_batches(rest).combine_chunks()
                anchor = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))
                if whole:
                    yield repeats(table.slice(0, whole))
                    rest = table.slice(whole).combine_chunks().to_batches()
        if rest:
            yield repeats(pa.Table.from_batches(rest))

    return run


def _single_starts(length: int) -> Callable:
    """Each start of a run as a run of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("string"))
            count = batch.column("count").to_numpy()
            at = np.repeat(np.arange(len(count)), count)
            inner = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
            begin = offsets[at] + inner
            content = span_hashes(data, begin, begin + length).view(np.int64)
            doc_id, copy = (batch.column(c).take(pa.array(at)) for c in ("doc_id", "copy"))
            start = pa.array(batch.column("start").to_numpy()[at] + inner, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(content), pa.array(content), doc_id, copy, start, pa.array(np.ones(len(at)), pa.int32())], ["anchor", "content", *_PLACE])

    return run


def _without(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, size, removed, spans = [], [], [], []
            for own, repeats in zip(batch.column("text"), batch.column("repeats"), strict=True):
                own = own.as_buffer().to_pybytes() if own.is_valid else b""
                kept, end, gone, number = [], 0, 0, 0
                if repeats.is_valid:
                    start, count = (repeats.values.field(c).to_numpy() for c in ("start", "count"))
                    by = np.argsort(start, kind="stable")
                    for a, b in zip(start[by].tolist(), (start + count + length - 1)[by].tolist(), strict=True):
                        if a > end or not number:
                            kept.append(own[end:a])
                            number, gone, end = number + 1, gone + b - a, b
                        elif b > end:
                            gone, end = gone + b - end, b
                kept.append(own[end:])
                text.append(b"".join(kept))
                size.append(len(own))
                removed.append(gone)
                spans.append(number)
            out = [pa.array(text, pa.binary()), *(pa.array(x, pa.int64()) for x in (size, removed, spans))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), *out], ["doc_id", "copy", "kept_text", "n_bytes", "n_removed", "n_spans"])

    return run


def _cut(length: int) -> Callable:
    """Replace each text that has repeats by what is left of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed = batch.column("repeats").is_valid()
            some = batch.filter(changed)
            kept = iter([text for left in _without(length)([some]) for text in left.column("kept_text").to_pylist()])
            text = [next(kept).decode(errors="ignore") if c else t for c, t in zip(changed.to_pylist(), batch.column("text").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(text, pa.string()), changed], ["row", "text", "changed"])

    return run


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.hash("text").alias("copy"), "text")


def _repeats(texts: DataFrame, length: int, common: int) -> DataFrame:
    """Runs of repeated starts in each document that has some."""
    compared = saved(_compared(texts.mapInArrow(_runs(length), f"anchor long, content long, {_PLACE_TYPE}")))

    differing = compared.where("NOT repeat")
    frequent = differing.groupBy("anchor").agg(F.count("*").alias("runs")).where(F.col("runs") > common)
    wanted = (
        differing.join(frequent, "anchor", "left")
        .groupBy("doc_id", "copy").agg(F.collect_list(F.struct("anchor", "start", "count", F.col("runs").isNotNull().alias("frequent"))).alias("wanted"))
    )
    strings = saved(_with_text(texts, wanted, "inner").mapInArrow(_cut_texts(length), f"anchor long, {_PLACE_TYPE}, frequent boolean, string binary"))
    sorted_out = strings.where("NOT frequent").drop("frequent").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_out(length), _PLACE_TYPE)
    single = _compared(strings.where("frequent").mapInArrow(_single_starts(length), f"anchor long, content long, {_PLACE_TYPE}"))

    repeats = sorted_out.unionByName(single.where("repeat").select(_PLACE)).unionByName(compared.where("repeat").select(_PLACE))
    return repeats.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("start", "count")).alias("repeats"))


def remove_repeats(documents: DataFrame, length: int = 100, common: int = COMMON_ANCHOR) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or further left in the same
    one. Strings are judged on the texts as given, may overlap, and never cross
    documents. ``length`` must exceed 32.

    Returns a row per input row: ``doc_id``, ``copy``, ``kept_text`` (binary: the
    remaining bytes joined), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs
    that do not touch). A null text is empty. A null doc_id comes before all others.
    ``copy`` is a hash of the text: rows that repeat both doc_id and text are one
    document, returned for each row; if a doc_id has several texts, they follow each
    other in the order of ``copy``. Other columns are ignored.
    """
    texts = _keyed(documents)
    return _with_text(texts, _repeats(texts, length, common), "left").mapInArrow(_without(length), "doc_id long, copy int, kept_text binary, n_bytes long, n_removed long, n_spans long")


def _with_text(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on document, a null doc_id included."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "copy": "found_copy"})
    return texts.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("copy") == F.col("found_copy")), how).drop("found_id", "found_copy")


def cut_repeats(documents: DataFrame, length: int = 100, common: int = COMMON_ANCHOR) -> DataFrame:
    """The documents with all their columns, and in ``text`` what ``remove_repeats`` keeps.

    Bytes of a character that a removed string cut through are left out as well. A text
    without repeats stays as it is, and ``n_chars``, if there is one, follows the text.
    """
    others = [c for c in documents.columns if c != "text"]
    keyed = documents.select(F.struct(*others).alias("row"), F.col("doc_id").cast("long"), F.hash("text").alias("copy"), "text")
    joined = _with_text(keyed, _repeats(_keyed(documents), length, common), "left")
    row = keyed.schema["row"].dataType.simpleString()
    cut = joined.select("row", "doc_id", "copy", "text", "repeats").mapInArrow(_cut(length), f"row {row}, text string, changed boolean")
    size = F.when(F.col("changed"), F.length("text")).otherwise(F.col("row.n_chars")) if "n_chars" in others else None
    return cut.select(*(F.col("text") if c == "text" else size.cast(documents.schema[c].dataType).alias(c) if c == "n_chars" else F.col("row")[c].alias(c) for c in documents.columns))
