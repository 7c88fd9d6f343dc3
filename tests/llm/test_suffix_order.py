import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cartlane.llm.suffix_order import suffix_order


def sorted_suffixes(strings):
    found, at = [], 0
    for string in strings:
        found += [(string[i:], at + i) for i in range(len(string))]
        at += len(string)
    return [i for _, i in sorted(found)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.binary(max_size=12) | st.text("ab", max_size=30).map(str.encode), max_size=6))
def test_equals_sorted_suffixes(strings):
    assert suffix_order(strings) == sorted_suffixes(strings)


def test_long_runs_and_repeats():
    rng = random.Random(3)
    base = bytes(rng.randrange(256) for _ in range(300))
    strings = [b"a" * 500, b"a" * 200 + b"b", base, base[50:], b"\x00\x00\xff\x00", base]
    assert suffix_order(strings) == sorted_suffixes(strings)
