"""Suffix arrays by linear grouping.

Every suffix belongs to the group of its longest Lyndon prefix. Groups are
finished in descending order: each member of a finished group lengthens the
prefix of the nearest smaller suffix on its left, which moves that suffix to a
higher group. Once all prefixes are known, one ascending walk over the groups
emits every suffix, because what follows its prefix is a smaller suffix that has
been emitted before. No suffix is ranked twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

#: Characters are stored inverted, so the smallest key of the heap is the greatest
#: group; the end mark lets a longer prefix come before a shorter one.
_INVERTED = bytes(255 - b for b in range(256))
_END = "Ā"


def suffix_order(strings: Sequence[bytes]) -> list[int]:
    """Starts of all suffixes in ascending order, counted over the joined strings.

    A suffix ends where its string ends; equal suffixes keep the order of the
    strings. Empty strings have no suffixes.
    """
    text = b"".join(strings).translate(_INVERTED).decode("latin-1")
    length = [1] * len(text)
    left, right = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
    ends = []
    at = 0
    for string in filter(None, strings):
        left[at] = -1
        at += len(string)
        right[at - 1] = -1
        ends.append(at)

    groups: dict[str, list[int]] = defaultdict(list)
    for i, char in enumerate(text):
        groups[char + _END].append(i)
    todo = list(groups)
    heapify(todo)
    finished = []
    while todo:
        key = heappop(todo)
        size = len(key) - 1
        members = [i for i in groups.pop(key) if length[i] == size]
        finished.append(members)
        grown = {}
        for i in members:
            smaller, after = left[i], right[i]
            if after >= 0:
                left[after] = smaller
            if smaller >= 0:
                right[smaller] = after
                length[smaller] += size
                grown[smaller] = None
        for i in grown:
            longer = text[i : i + length[i]] + _END
            if longer in groups:
                groups[longer].append(i)
            else:
                groups[longer] = [i]
                heappush(todo, longer)
    return _emitted(finished[::-1], length, ends)


def _emitted(groups: list[list[int]], length: list[int], ends: list[int]) -> list[int]:
    """Walk the groups upwards; each suffix calls those whose prefix ends where it begins."""
    ordered: list[list[int]] = [[] for _ in groups]
    place: list[list[int]] = [[]] * len(length)
    for out, members in zip(ordered, groups, strict=True):
        for i in members:
            place[i] = out
    callers: dict[int, list[int]] = defaultdict(list)
    for i, n in enumerate(length):
        callers[i + n].append(i)
    for end in ends:
        for i in callers.pop(end):
            place[i].append(i)
    order = []
    for out in ordered:
        for suffix in out:  # grows while it is read: a prefix may follow itself
            for i in callers.get(suffix, ()):
                place[i].append(i)
        order += out
    return order
