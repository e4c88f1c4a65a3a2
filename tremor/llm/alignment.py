"""Longest common subsequences with one machine word, or one long integer, per step."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def _steps(a: Sequence[Hashable], b: Sequence[Hashable]):
    """After each item of ``b``, a bit set over ``a`` whose zeros mark where the common length grows."""
    full, places = (1 << len(a)) - 1, {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    row = full
    for item in b:
        same = row & places.get(item, 0)
        row = (row + same | row - same) & full
        yield row


def common_length(a: Sequence[Hashable], b: Sequence[Hashable]) -> int:
    """Length of the longest common subsequence."""
    row = (1 << len(a)) - 1
    for row in _steps(a, b):
        pass
    return len(a) - row.bit_count()


def common_positions(a: Sequence[Hashable], b: Sequence[Hashable]) -> set[int]:
    """Positions in ``b`` of one longest common subsequence."""
    rows = [(1 << len(a)) - 1, *_steps(a, b)]
    i, j, found = len(a), len(b), set()

    def length(i: int, j: int) -> int:
        return i - (rows[j] & (1 << i) - 1).bit_count()

    while i and j:
        if length(i, j) == length(i, j - 1):
            j -= 1
        elif length(i, j) == length(i - 1, j):
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.add(j)
    return found
