"""Licence notices in documents: fixed phrases, and lines that contain a known notice.

Lines and notices are compared as sets of words. A notice may also be wrapped over
neighbouring lines of a paragraph. Words are ordered by how many documents hold them,
rarest first. A paragraph that contains enough of a notice must hold one of the notice's
rarest words, so only those words open a comparison; the number and order of the other
known words in the paragraph rule out most of what remains.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import ALPHANUMERIC, Words, find_words, slices, text_bytes

#: Phrases whose every place is reported, and their labels.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]

#: Notices by which common licences are declared, and their labels.
NOTICES = [
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("Released under the MIT License", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "bsd"),
    ("This work is licensed under the GNU General Public License", "gpl"),
    ("This work is licensed under the GNU General Public License, version 2", "gpl-2.0"),
    ("This work is licensed under the GNU General Public License, version 3", "gpl-3.0"),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License", "gpl"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2.0"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("This work is dedicated to the public domain under CC0 1.0", "cc0"),
]


class Notices(NamedTuple):
    """Word hashes of all notices, rarest first, and each notice as positions among them."""

    words: np.ndarray
    sets: list[list[int]]
    #: How many words a match must share with each notice.
    needed: list[int]
    #: How many words a notice may spread over where it is wrapped.
    longest: list[float]
    #: Notices that a word opens, with its position in them.
    opened: dict[int, list[tuple[int, int]]]


class Match(NamedTuple):
    """A notice in a text: the first word of its first line, and the closest words that hold what is shared."""

    text: int
    first_word: int
    notice: int
    containment: float
    shared: int
    start: int
    end: int


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return find_words(data, np.array([0, len(data)]), ALPHANUMERIC).hash


def order_notices(texts: Sequence[str], frequency: Counter[int], containment: float, spread: float | None) -> Notices:
    """Sort the words of the notices by frequency and choose those that open a comparison."""
    hashes = [_hashes(t).tolist() for t in texts]
    sets = [set(h) for h in hashes]
    words = sorted(set().union(*sets), key=lambda w: (frequency[w], w))
    place = {w: i for i, w in enumerate(words)}
    ordered = [sorted(place[w] for w in s) for s in sets]
    needed = [math.ceil(containment * len(s) - 1e-9) for s in sets]
    opened: dict[int, list[tuple[int, int]]] = {}
    for i, (own, need) in enumerate(zip(ordered, needed, strict=True)):
        for position, word in enumerate(own[: len(own) - need + 1]):
            opened.setdefault(word, []).append((i, position))
    return Notices(np.array(words, dtype=np.uint64), ordered, needed, [math.inf if spread is None else spread * len(h) for h in hashes], opened)


def _lookup(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are known, and their positions in ``known``."""
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[known & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
    by = np.argsort(known)
    found = by[np.minimum(np.searchsorted(known, hashes[at], sorter=by), len(known) - 1)] if len(known) else at
    same = known[found] == hashes[at] if len(known) else at < 0
    return at[same], found[same]


def _document_counts(known: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(*text_bytes(part.column("text")), ALPHANUMERIC)
                at, found = _lookup(words.hash, known)
                text = np.searchsorted(words.first, at, side="right") - 1
                total += np.bincount(np.unique(text * len(known) + found) % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(total)], ["word", "documents"])

    return run


def _paragraphs(data: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each line, and the number of its paragraph; a line without words ends one."""
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
    blank = np.diff(np.searchsorted(words.start, np.append(breaks, len(data)))) == 0
    begins = np.isin(breaks, offsets[:-1])
    begins[1:] |= blank[:-1]
    return breaks, np.cumsum(begins)


def matching_runs(hits: Iterable[tuple[int, int, int]], need: int, longest: float) -> dict[tuple[int, int], tuple[int, int, int]]:
    """First and last line of each match of a notice in a paragraph.

    Each has the number of shared words, and the first and last position of the closest
    words that hold them.

    ``hits`` are position, word and line of the notice's words. A line counts as a whole.
    Several lines count by ``longest`` consecutive words at most, and only if they share
    more than any fewer of them.
    """
    runs: dict[tuple[int, int], tuple[int, int, int]] = {}
    latest: dict[int, tuple[int, int]] = {}
    for at, word, line in hits:
        latest.pop(word, None)
        latest[word] = at, line
        if len(latest) < need:
            continue
        for shared, (start, top) in enumerate(reversed(latest.values()), 1):
            if top != line and at - start >= longest:
                break
            best, begin, end = runs.get((top, line), (0, 0, 0))
            if shared >= need and (shared, start - at) > (best, begin - end):
                runs[top, line] = shared, start, at

    kept, lowest = set(), {}
    for top, last in sorted(runs, key=lambda run: (run[1], -run[0])):  # fewer lines come first
        shared = runs[top, last][0]
        if all(line < top for number, line in lowest.items() if number >= shared):
            kept.add((top, last))
        lowest[shared] = max(top, lowest.get(shared, top))
    return {run: match for run, match in runs.items() if run in kept}


def contained_notices(data: np.ndarray, offsets: np.ndarray, words: Words, notices: Notices) -> list[Match]:
    """Every match of a notice."""
    at, found = _lookup(words.hash, notices.words)
    breaks, paragraphs = _paragraphs(data, offsets, words)
    line = np.searchsorted(breaks, words.start[at], side="right") - 1
    within = paragraphs[line]
    keys = np.unique(within * len(notices.words) + found)
    paragraph, known = keys // len(notices.words), keys % len(notices.words)
    opens = np.zeros(len(notices.words), dtype=bool)
    opens[list(notices.opened)] = True
    first = np.searchsorted(paragraph, np.unique(paragraph[opens[known]]))
    out = []
    for start, own in zip(first.tolist(), paragraph[first].tolist(), strict=True):
        held = known[start : np.searchsorted(paragraph, own, side="right")].tolist()
        tried = set()
        for i, word in enumerate(held):
            for notice, position in notices.opened.get(word, ()):
                size, need = len(notices.sets[notice]), notices.needed[notice]
                if notice in tried:
                    continue
                tried.add(notice)
                if len(held) < need or min(len(held) - i, size - position) < need:
                    continue
                if len(set(held).intersection(notices.sets[notice])) < need:
                    continue
                hits = np.arange(*np.searchsorted(within, [own, own + 1]))
                hits = hits[np.isin(found[hits], notices.sets[notice])]
                runs = matching_runs(zip(at[hits].tolist(), found[hits].tolist(), line[hits].tolist(), strict=True), need, notices.longest[notice])
                for (top, _), (shared, begin, end) in runs.items():
                    word_at = int(np.searchsorted(words.start, breaks[top]))
                    text = int(np.searchsorted(words.first, word_at, side="right")) - 1
                    out.append(Match(text, word_at, notice, shared / size, shared, begin, end))
    return out


def closest_notices(matches: Sequence[Match]) -> set[int]:
    """Notices of a text's matches, without those whose words belong to a match that fits better.

    That is one with higher containment or, as a short notice may be part of a longer
    one, with more shared words at the same containment.
    """
    def fit(match: Match) -> tuple[float, int]:
        return match.containment, match.shared

    begin = min((m.start for m in matches), default=0)
    taken = np.zeros(max((m.end + 1 for m in matches), default=0) - begin, dtype=bool)
    out = set()
    for _, equal in groupby(sorted(matches, key=fit, reverse=True), fit):
        for match in [m for m in equal if not taken[m.start - begin : m.end + 1 - begin].any()]:
            taken[match.start - begin : match.end + 1 - begin] = True
            out.add(match.notice)
    return out


def phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """First words of all places where the phrase's words follow each other within a text."""
    at = np.flatnonzero(words.hash[: max(0, len(words.hash) - len(phrase) + 1)] == phrase[0])
    for i, word in enumerate(phrase[1:], 1):
        at = at[words.hash[at + i] == word]
    text = np.searchsorted(words.first, at, side="right") - 1
    return at[at + len(phrase) <= words.first[text + 1]]


_MATCHES = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("containment", pa.float64())]))


def _scanned(phrases: Sequence[tuple[str, str]], labels: Sequence[str], notices: Notices) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                words = find_words(data, offsets, ALPHANUMERIC)
                places: list[list[tuple[int, str]]] = [[] for _ in range(part.num_rows)]
                for phrase, label in phrases:
                    at = phrase_places(words, _hashes(phrase))
                    text = np.searchsorted(words.first, at, side="right") - 1
                    for i, word in zip(text.tolist(), (at - words.first[text]).tolist(), strict=True):
                        places[i].append((word, label))
                matches: list[list[Match]] = [[] for _ in range(part.num_rows)]
                for match in contained_notices(data, offsets, words, notices):
                    matches[match.text].append(match)
                found = [[{"label": labels[m.notice], "first_word": m.first_word - int(words.first[m.text]), "containment": m.containment} for m in own] for own in matches]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(words.first)), pa.array([len(p) for p in places], pa.int64()),
                    pa.array([min(p)[0] if p else None for p in places], pa.int64()), pa.array([max(p)[0] if p else None for p in places], pa.int64()),
                    pa.array([sorted({label for _, label in p}) for p in places], pa.list_(pa.string())), pa.array(found, _MATCHES),
                    pa.array([sorted({labels[n] for n in closest_notices(own)}) for own in matches], pa.list_(pa.string())),
                ], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "notices", "notice_labels"])

    return run


def scan_licenses(documents: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES, containment: float = 0.8, spread: float | None = 2) -> DataFrame:
    """Find licence phrases, and every line that holds ``containment`` of a notice's distinct words.

    Neighbouring lines, up to one without words, are also compared together: a notice
    wrapped over them is found if it spreads over at most ``spread`` times its number of
    words, as comment signs and the like may stand between; None sets no limit, so that a
    long paragraph may hold a short notice by chance. The lines are a match of their own if
    they hold more of the notice than any fewer of them.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    ``phrases`` and ``notices`` are pairs of text and label; texts without words are an error.

    Returns a row per document row: ``doc_id``, ``n_words``, ``n_base`` (places of
    phrases), ``first_word`` and ``last_word`` (their smallest and largest position, from
    0; null if none), ``base_labels``, ``notices`` (``label``, ``first_word`` of the first
    line and ``containment`` of each match) and ``notice_labels`` (labels of the matches,
    without those whose words fit another notice better). A null or empty text has none. Repeated rows
    are each returned; other columns are ignored.
    """
    texts = [text for text, _ in notices]
    known = np.unique(np.concatenate([_hashes(t) for t in texts]))
    counts = documents.select("text").mapInArrow(_document_counts(known), "word long, documents long").groupBy("word").sum("documents").collect()
    frequency = Counter({word % (1 << 64): number for word, number in counts})
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, notices array<struct<label:string,first_word:long,containment:double>>, notice_labels array<string>"
    return documents.select("doc_id", "text").mapInArrow(_scanned(phrases, [label for _, label in notices], order_notices(texts, frequency, containment, spread)), schema)
